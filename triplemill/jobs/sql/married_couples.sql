-- uses: people_pairs
WITH members AS (
    SELECT subject AS marriage, object AS person FROM people_pairs WHERE predicate = 'people.marriage.spouse'
    UNION SELECT object, subject FROM people_pairs WHERE predicate = 'people.person.spouse_s'
)
SELECT marriage, a.person AS person_a, b.person AS person_b,
       (SELECT min(subject_name) FROM people_facts WHERE subject = a.person) AS name_a,
       (SELECT min(subject_name) FROM people_facts WHERE subject = b.person) AS name_b,
       (SELECT min(object) FROM people_pairs WHERE subject = marriage AND predicate = 'people.marriage.from')
           AS from_date,
       (SELECT max(object) FROM people_pairs WHERE subject = marriage AND predicate = 'people.marriage.to') AS to_date
FROM members a JOIN members b USING (marriage) WHERE a.person < b.person
