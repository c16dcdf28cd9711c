"""Make labelled lines to teach a tagger personal data where nobody has labelled any. All values are random."""

import random
import re
import string
from collections.abc import Sequence

from triplemill.llm.semi_crf import Span
from triplemill.llm.span_features import luhn_sum

# Template syntax: # is a digit, % a non-zero digit, ^ an uppercase letter, and <x> a placeholder that is filled from
# _PLACEHOLDER_VALUES or with a generated value.
_PII_TEMPLATES = {
    "email": "<user>@<word>.<domain>|<user>@<word>#.<word>.<domain>|<user> [at] <word> [dot] <domain>"
    "|<user>(at)<word>.<domain>|<user> (at) <word> (dot) <domain>",
    "ip": "<octet>.<octet>.<octet>.<octet>",
    "card": "<card>",
    "phone": "+% (%##) ###-####|+%# %## ### ####|+%# % ## ## ## ##|+%#########|(%##) ###-####|%##-###-####"
    "|%##.###.####|0%# #### ####|0% ## ## ## ##",
    "name": "<given> <Word>|<given> <Word>|<given> ^. <Word>|<Word> <Word>|<given>|<Word>|<WORD> <WORD>"
    "|<uncased>|<uncased> <uncased>",
    "address": "%# <Word> <street>|%## <Word> <street>|%### <Word> <Word> <street>|% <Word> <street>"
    "|%# <rue> <Word>|%# <rue> de la <Word>|% <rue> du <Word>|Calle <Word> %#|<Word> Straße %#",
    "birth_date": "19##-0%-1#|1#/0%/19##|2#.0%.19##|% <month> 19##|<month> 1#, 19##",
    "national_id": "%##-##-####",
    "bank_account": "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|DE####################"
    "|FR## #### #### #### #### #### ###|FR## #### #### #### #### #^## ###|ES## #### #### #### #### ####",
}

# Cue phrases that precede a value of each kind. An empty alternative lets the value appear without a cue.
_CUE_PHRASES = {
    "email": "||email|e-mail:|write to|contact",
    "ip": "||address|from|host|IP:",
    "card": "||card|card number|Visa|paid with",
    "phone": "||call|phone:|tel.|call me at|mobile|fax",
    "name": "my name is|Mr.|Mrs.|Ms.|Dr.|Prof.|dear|name:|signed|regards,|patient|ich heiße|je m'appelle|me llamo",
    "address": "|lives at|address:|ship to|at",
    "birth_date": "born|born on|date of birth:|DOB|birthday|geboren am",
    "national_id": "|SSN|SSN:|social security number",
    "bank_account": "|IBAN|IBAN:|account",
}

# Hard negatives: strings that contain digits or uppercase letters but are not PII.
_HARD_NEGATIVE_TEMPLATES = (
    "%|%#|%##|19##|20##|%.#|%.#.#|version %.#|Version %.#.|v%.#.##|^^ ^^-^^ %.#.|$%#.##|%,###|%#:##|(%#)|[%]|%#-%#"
    "|20##-0%-1#|on 19##-0%-1#|1#/0%/19##|on % <month> 19##|<month> 1#, 20##|order %#######|ISBN 978-#-###-#####-#"
    "|<not_card>|<not_card>|<not_card>|<octet>.9##.<octet>.<octet>|3##.<octet>.<octet>.<octet>|<hex>|<word>=<hex>"
    "|^^^^#^^#^^^##^^^^^#^|<word>#|@<word>|%# <word>|%# <Word>|<Word> <Word>|<Word> <Word>|the <Word> <Word>,"
    "|<Word> <Word> <Word>|^^^ <Word> <Word> <Word>,|<Word> <Word> <Word> <Word> <Word> <Word>|^. <Word>"
    "|<Word>|<WORD>|<WORD> <WORD>|<WORD> <WORD> <WORD>|<uncased>|<uncased> <uncased>|<uncased> <uncased> <uncased>"
    "|<Common>|<Common> <Word>|The <Word>|signed The <Word>|signed the <Word> <Word>|<word> at <word> the <domain>"
)

_PLACEHOLDER_VALUES = {
    "user": "<word>|<word>.<word>|<word>.##|<word>_<word>|<word>##",
    "domain": "com|org|net|de|fr|es",
    "given": "Ahmed|Ali|Alice|Ana|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emma"
    "|Fatima|George|Hans|Ivan|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Luis|Maria"
    "|Marie|Mary|Michael|Mohammed|Olga|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|William",
    "rue": "rue|rue|avenue|boulevard",
    "street": "Avenue|Ave|Boulevard|Drive|Lane|Road|Rd|Street|St",
    "month": "January|February|March|April|May|June|July|August|September|October|November|December",
    "filler": "<word>|<word>|<word>|<word>|<word>|<word>|<word>,|<word>.|<word>. <Word>|<common>|<common>|<common>",
    "common": "a|am|and|at|by|de|der|el|for|from|in|is|it|la|le|me|number|of|on|que|the|to|und|was|with",
}

PII_KINDS = tuple(_PII_TEMPLATES)

_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|[#%^]")
_WILDCARD_CHARSETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "^": string.ascii_uppercase,
}

# All caseless scripts map to the same word-shape feature, so training on one script covers them all.
_CJK_CODE_POINTS = range(0x4E00, 0x9FA6)


def generate_labelled_lines(
    num_lines: int, seed: int = 0, phrases: Sequence[str] = ()
) -> list[tuple[str, list[Span]]]:
    """Lines with a mix of personal data and look-alikes, each with its spans. Half of the filler is ``phrases``."""
    rng = random.Random(seed)
    return [_generate_labelled_line(rng, phrases) for _ in range(num_lines)]


def _generate_labelled_line(
    rng: random.Random, phrases: Sequence[str]
) -> tuple[str, list[Span]]:
    def generate_filler(min_words: int) -> str:
        if phrases and rng.random() < 0.5:
            return f"{rng.choice(phrases)} "
        return "".join(
            _expand_template("<filler> ", rng) for _ in range(rng.randint(min_words, 2))
        )

    line, spans = generate_filler(0), []
    for remaining in reversed(range(rng.randint(1, 2))):
        if (roll := rng.random()) < 0.55:
            # A full name that starts with a common given name needs no cue phrase.
            kind = rng.choice(PII_KINDS) if roll < 0.5 else "name"
            line += (
                f"{_expand_template(_CUE_PHRASES[kind], rng)} ".lstrip()
                if roll < 0.5
                else ""
            )
            value = _expand_template(
                _PII_TEMPLATES[kind] if roll < 0.5 else "<given> <Word>", rng
            )
            spans.append((kind, len(line), len(line) + len(value)))
        else:
            value = _expand_template(_HARD_NEGATIVE_TEMPLATES, rng)
        line += (
            value + _expand_template(" | | |, |. ", rng) + generate_filler(remaining)
        )
    return line.rstrip(), spans


def _expand_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[1]:
            case None:
                return rng.choice(_WILDCARD_CHARSETS[placeholder[0]])
            case "word" | "Word" | "WORD":
                word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
                return {"word": word, "Word": word.title(), "WORD": word.upper()}[
                    placeholder[1]
                ]
            case "Common":
                return _expand_template("<common>", rng).title()
            case "uncased":
                return "".join(
                    map(chr, rng.choices(_CJK_CODE_POINTS, k=rng.randint(2, 3)))
                )
            case "octet":
                return str(rng.randrange(256))
            case "hex":
                return rng.randbytes(rng.randint(4, 20)).hex()
            case "card" | "not_card":
                return _generate_card_number(rng, valid=placeholder[1] == "card")
        return _expand_template(_PLACEHOLDER_VALUES[placeholder[1]], rng)

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, rng.choice(template.split("|")))


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    payload = _expand_template(
        "%##############|%##############|%### #### #### ###|%###-####-####-###|3### ###### ####",
        rng,
    )
    checksum = -luhn_sum(re.sub("[ -]", "", payload), shift=1) + (
        0 if valid else rng.randint(1, 9)
    )
    return f"{payload}{checksum % 10}"
