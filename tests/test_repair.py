"""Tests for normalizing the delimiters in dump lines. The misformatted and malformed lines are synthetic."""

from tests.support import TITLE, line, make_lines_df, ns, rows
from triplemill import cli
from triplemill.operators.repair import repair_lines
from triplemill.plans.build import read_build_table
from triplemill.vocabulary import PARENTS

LONG_LITERAL = '"' + r"\" " * 50_000 + '"'
EXPECTED_REPAIRS = {
    "<s> <p> <o> .": "<s>\t<p>\t<o>\t.",
    "  <s>   <p>\t <o>.": "<s>\t<p>\t<o>\t.",
    "<s>\t<p>\t<o>\t.\r": "<s>\t<p>\t<o>\t.",
    '<s> <p> "two  words . $1 \\"x\\"  "@en-GB .': '<s>\t<p>\t"two  words . $1 \\"x\\"  "@en-GB\t.',
    '<s> <p> "1986"^^<year> .': '<s>\t<p>\t"1986"^^<year>\t.',
    "_:a <p> 1.8 .": "_:a\t<p>\t1.8\t.",
    f"<s> <p> {LONG_LITERAL} .": f"<s>\t<p>\t{LONG_LITERAL}\t.",
}
UNCHANGED_LINES = [
    "<s>\t<p>\t<o>\t.",
    "",
    "# <s> <p> <o> .",
    "<s> <p> <o>",
    "<s> <p> .",
    "<s> <p> 1.",
    '<s> <p> "cut off .',
    '<s> <p> "raw\ttab" .',
    "<s> <p> <o> <graph> .",
]


def test_repairs_complete_statements_and_leaves_other_lines_unchanged(spark):
    repaired = repair_lines(make_lines_df(spark, [*EXPECTED_REPAIRS, *UNCHANGED_LINES]))
    expected = [
        *((text, True) for text in EXPECTED_REPAIRS.values()),
        *((text, False) for text in UNCHANGED_LINES),
    ]
    assert rows(repaired.orderBy("pos").drop("pos")) == expected
    assert repair_lines(repaired).where("repaired").count() == 0


def test_space_delimited_dump_builds_after_repair(spark, tmp_path):
    lines = [
        line("m.a", TITLE, '"First"'),
        line("m.a", TITLE, '"Second"'),
        line("m.a", PARENTS, ns("m.b")),
    ]
    (tmp_path / "dump.nt").write_text("\r\n".join(lines).replace("\t", " "))
    dump_path, repaired_dir, output_dir = (
        str(tmp_path / name) for name in ("dump.nt", "repaired", "out")
    )
    assert cli.main(["repair", dump_path, repaired_dir], spark) == 0
    assert cli.main(["build", output_dir, "--dump", repaired_dir], spark) == 0
    assert rows(read_build_table(spark, output_dir, "people")) == [
        ("m.a", PARENTS, "m.b", "First", None)
    ]
