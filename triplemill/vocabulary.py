"""URIs and predicate IDs that define the knowledge graph's vocabulary."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    """Publisher-specific URIs, without angle brackets."""

    namespace: str = "http://rdf.graph.example/ns/"
    title: str = "http://rdf.graph.example/key/wiki.en_title"
    label: str = "http://vocab.example/rdf-schema#label"
    rdf_type: str = "http://vocab.example/rdf-syntax-ns#type"
    xsd: str = "http://vocab.example/XMLSchema#"

    @property
    def prefix(self) -> str:
        """The prefix shared by all terms in the namespace."""
        return f"<{self.namespace}"

    def term(self, short_id: str) -> str:
        """Expand a short ID to the full bracketed URI used in the dump."""
        return bracketed(self.namespace + short_id)


def bracketed(uri: str) -> str:
    """Wrap a URI in angle brackets, as it appears in the dump."""
    return f"<{uri}>"


DEFAULT_VOCABULARY = Vocabulary()

# Short IDs of the predicates that the jobs interpret.
OBJECT_KEY = "type.object.key"
OBJECT_NAME = "type.object.name"
OBJECT_TYPE = "type.object.type"
TYPE_INSTANCE = "type.type.instance"
UNIQUE_PROPERTY = "type.property.unique"
EXPECTED_TYPE = "type.property.expected_type"
REVERSE_PROPERTY = "type.property.reverse_property"
REPLACED_BY = "common.topic.replaced_by"

# Almost every entity has this type, so it is uninformative.
UNIVERSAL_TYPE = "common.topic"

PERSON_PREFIX = "people.person."
BIRTH_DATE = "people.person.date_of_birth"
BIRTH_PLACE = "people.person.place_of_birth"
DEATH_DATE = "people.deceased_person.date_of_death"
DEATH_PLACE = "people.deceased_person.place_of_death"
PLACES_LIVED = "people.person.places_lived"
GENDER = "people.person.gender"
LANGUAGES = "people.person.languages"
NATIONALITY = "people.person.nationality"
PROFESSION = "people.person.profession"
PARENTS = "people.person.parents"
CHILDREN = "people.person.children"
PERSON_MARRIAGE = "people.person.spouse_s"
MARRIAGE_SPOUSE = "people.marriage.spouse"
MARRIAGE_FROM = "people.marriage.from"
MARRIAGE_TO = "people.marriage.to"
FILM_CREDITS = (
    "film.actor.film",
    "film.director.film",
    "film.producer.film",
    "film.writer.film",
)

PLACE_PREFIX = "location.location."
CONTAINED_BY = "location.location.containedby"
CONTAINS = "location.location.contains"
GEOLOCATION = "location.location.geolocation"
LATITUDE = "location.geocode.latitude"
LONGITUDE = "location.geocode.longitude"

EVENT_START = "time.event.start_date"
EVENT_END_DATE = "time.event.end_date"
