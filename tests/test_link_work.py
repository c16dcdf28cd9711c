"""Link prediction never materializes the full candidate set, and finds triangles regardless of vertex degree."""

import random
from itertools import permutations
from unittest.mock import patch

from tests.support import LINKS_SCHEMA, rows
from triplemill.learning import links
from triplemill.scale.frames import literal_table
from triplemill.scale.pinning import Workspace


def test_finds_triangles_using_only_the_steps_table(spark):
    rng = random.Random(0)
    edges = {
        edge for _ in range(40) for edge in permutations(rng.sample("abcdefghijkl", 2))
    }
    step_rows = [
        (a, step, b, 2 * sum(b == end for _, end in edges))
        for a, b in edges
        for step in ("p", "^p")
    ]
    with Workspace(spark) as workspace:
        steps = workspace.pin(
            literal_table(
                spark, step_rows, "start string, step string, end string, degree long"
            )
        )
        actual = sorted(rows(links._find_triangles(steps, workspace)))
    expected = [
        (a, b, c)
        for a, b, c in permutations("abcdefghijkl", 3)
        if {(a, b), (b, c), (a, c)} <= edges
    ]
    assert actual and actual == expected


def test_candidates_are_aggregated_without_being_materialized(spark):
    known_links = [(f"a{n}", "child", f"b{n}") for n in range(20)] + [
        (f"b{n}", "parent", f"a{n}") for n in range(19)
    ]
    with patch.object(
        Workspace, "pin", autospec=True, side_effect=Workspace.pin
    ) as pin_spy:
        predictions = links.predict_links(
            literal_table(spark, known_links, LINKS_SCHEMA)
        )
    assert rows(predictions.drop("score")) == [("b19", "parent", 1, "a19", "^child")]
    assert not [
        call for call in pin_spy.call_args_list if "place" in call.args[1].columns
    ]
