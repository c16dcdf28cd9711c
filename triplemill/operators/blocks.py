"""Check that each subject's lines are contiguous in a dump, and repair a dump in which they are not."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from triplemill.functions.text import is_data_line, spaced_field
from triplemill.operators.triples import format_triple
from triplemill.scale.frames import literal_table
from triplemill.scale.joins import balanced_join
from triplemill.scale.ordering import (
    add_row_numbers,
    running_min,
    add_running_aggregates,
)
from triplemill.scale.pinning import pin
from triplemill.schemas import STATEMENT_COLUMNS

_REPORT_SCHEMA = "status string, triples bigint, line_no bigint, subject string"


def check_subject_blocks(lines: DataFrame) -> DataFrame:
    """Report the status (``sorted``, ``not_sorted`` or ``empty``), data line count and first non-contiguous line.

    Blocks need not be in alphabetical order. Comments and blank lines do not break a block, but they count
    towards ``line_no``.
    """
    data_lines = lines.where(is_data_line("line")).select(
        "pos", spaced_field("line", 1).alias("subject")
    )
    subject_ranges = pin(
        data_lines.groupBy("subject").agg(
            F.min("pos").alias("start"),
            F.max("pos").alias("end"),
            count("*").alias("lines"),
        ),
        lines=F.sum("lines"),
    )
    triple_count = subject_ranges.metrics["lines"] or 0
    violation = _find_first_violation(data_lines, subject_ranges.frame)
    if violation is None:
        return literal_table(
            lines.sparkSession,
            [("sorted" if triple_count else "empty", triple_count, None, None)],
            _REPORT_SCHEMA,
        )
    return lines.where(col("pos") <= violation.pos).agg(
        lit("not_sorted").alias("status"),
        lit(triple_count).cast("long").alias("triples"),
        count("*").alias("line_no"),
        lit(violation.subject).alias("subject"),
    )


def regroup_statements(triples: DataFrame) -> DataFrame:
    """Return deduplicated statements as ``(line_no, line, copies)``, grouped by subject in order of first appearance."""
    statements = pin(
        triples.groupBy(*STATEMENT_COLUMNS).agg(
            F.min("pos").alias("pos"), count("*").alias("copies")
        )
    ).frame
    with_block_start = balanced_join(
        statements, statements.groupBy("s").agg(F.min("pos").alias("start")), "s"
    )
    lines = with_block_start.select(
        "start", "pos", format_triple().alias("line"), "copies"
    )
    return add_row_numbers(lines, ["start", "pos"], "line_no").select(
        "line_no", "line", "copies"
    )


def _find_first_violation(
    data_lines: DataFrame, subject_ranges: DataFrame
) -> Row | None:
    """Return the first line whose subject reappears after its block has ended, or None.

    All blocks before that line are contiguous, so it is the first line positioned after the start of the next
    subject in order of first appearance. This requires sorting only the subjects, not the lines.
    """
    with_next_start = add_running_aggregates(
        subject_ranges, ["start"], after={"next_start": running_min("start")}
    )
    non_contiguous = pin(
        with_next_start.where(col("end") > col("next_start")), latest=F.min("end")
    )
    if not non_contiguous.rows:
        return None
    candidates = balanced_join(
        data_lines.where(col("pos") <= non_contiguous.metrics["latest"]),
        non_contiguous,
        "subject",
    )
    return (
        candidates.where(col("pos") > col("next_start"))
        .orderBy("pos")
        .select("pos", "subject")
        .first()
    )
