"""DataFrame-to-DataFrame transformations that can be chained with ``DataFrame.transform``.

They share these schemas:

- lines: ``pos, line``
- triples: ``pos, s, p, o``, the raw terms as they appear in the dump
- links: ``subject, predicate, object``, the short ids of triples whose terms are all in the namespace
- names: ``id, name``, one row per id
- facts: ``subject, predicate, object, subject_name, object_name``
- events: ``date, subject, predicate, subject_name``
"""
