"""Rule lists: the predicates and predicate prefixes that route triples to tables."""

from collections.abc import Mapping, Sequence

from triplemill.vocabulary import BIRTH_DATE, DEFAULT_VOCABULARY, Vocabulary

# Lists that match by prefix. All other lists match predicates exactly.
PREFIX_LISTS = ("people", "locations", "media")

# High-volume metadata predicates that no table uses.
EXCLUDED_PREDICATES = (
    "common.notable_for.display_name",
    "type.object.key",
    "type.object.type",
    "type.type.instance",
)

# Predicate prefixes for the people table. The trailing dot prevents "film.actor." from matching "film.actors".
PEOPLE_PREFIXES = (
    "book.author.",
    "celebrities.celebrity.",
    "film.actor.",
    "film.director.",
    "film.producer.",
    "film.writer.",
    "government.politician.",
    "government.us_president.",
    "military.military_person.",
    "music.artist.",
    "music.composer.",
    "people.",
    "royalty.monarch.",
    "sports.pro_athlete.",
    "tv.tv_actor.",
)

# Predicate prefixes for the locations table.
LOCATION_PREFIXES = (
    "architecture.structure.",
    "geography.",
    "location.",
    "travel.travel_destination.",
)

# Predicates for the events table. Misspellings such as "occurance" match the source graph.
DATE_PREDICATES = (
    "architecture.ownership.start_date",
    "architecture.structure.destruction_date",
    "astronomy.astronomical_discovery.discovery_date",
    "award.hall_of_fame_induction.date",
    "biology.organism.date_of_birth",
    "book.book_edition.publication_date",
    "book.periodical.final_issue_date",
    "book.periodical.first_issue_date",
    "book.written_work.date_of_first_publication",
    "book.written_work.date_written",
    "broadcast.podcast_feed.date_published",
    "business.company_name_change.start_date",
    "comic_strips.comic_strip.date_of_first_strip",
    "computer.software.latest_release_date",
    "cvg.computer_videogame.release_date",
    "cvg.game_version.release_date",
    "fictional_universe.fictional_character.date_of_birth",
    "film.film.initial_release_date",
    "film.film.release_date_s",
    "geography.mountain.date_of_first_ascent",
    "interests.collectable_item.release_date",
    "medicine.hospital.date_founded",
    "music.album.release_date",
    "music.composition.date_completed",
    "music.music_video.initial_release_date",
    "music.release.release_date",
    "opera.opera.date_of_first_performance",
    "opera.opera.date_written",
    "organization.organization.date_founded",
    "people.deceased_person.date_of_burial",
    "people.deceased_person.date_of_death",
    "people.person.date_of_birth",
    "projects.project.actual_completion_date",
    "projects.project.start_date",
    "royalty.noble_title_tenure.from_date",
    "spaceflight.satellite.launch_date",
    "theater.play.date_of_first_performance",
    "theater.theater_production.date_opened",
    "time.event.end_date",
    "time.event.start_date",
    "time.recurring_event.date_of_final_occurance",
    "time.recurring_event.date_of_first_occurance",
    "tv.tv_program.air_date_of_final_episode",
    "tv.tv_program.air_date_of_first_episode",
    "tv.tv_series_episode.air_date",
    "user.zorvik.misc.murdered_person.date_murdered",
    "visual_art.artwork.date_begun",
    "visual_art.artwork.date_completed",
)

# Predicates used to preview a dump, in addition to the title.
PREVIEW_PREDICATES = ("common.topic.official_website", BIRTH_DATE)


class RuleBook:
    """Named rule lists, where each rule is a URI without angle brackets. Undefined lists default to empty."""

    def __init__(self, rule_lists: Mapping[str, Sequence[str]]):
        self.lists = {
            name: tuple(sorted(set(rules))) for name, rules in rule_lists.items()
        }

    def __getitem__(self, name: str) -> tuple[str, ...]:
        return self.lists.get(name, ())

    def overridden_by(self, other: "RuleBook") -> "RuleBook":
        """Return a merged copy in which lists from ``other`` replace those with the same name."""
        return RuleBook(self.lists | other.lists)


def default_rules(vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> RuleBook:
    """Return the built-in rule lists, expanded to full URIs in the given vocabulary."""

    def to_uris(short_ids: Sequence[str]) -> list[str]:
        return [vocabulary.namespace + short_id for short_id in short_ids]

    return RuleBook(
        {
            "exclude": [*to_uris(EXCLUDED_PREDICATES), vocabulary.rdf_type],
            "people": to_uris(PEOPLE_PREFIXES),
            "locations": to_uris(LOCATION_PREFIXES),
            "dates": to_uris(DATE_PREDICATES),
            "skim": [*to_uris(PREVIEW_PREDICATES), vocabulary.title],
        }
    )
