"""Load job for JSON Lines feeds.

A file containing a single JSON value must be parsed by one task. JSON Lines files are splittable, so this job
scales to inputs of any size, and a corrupt line does not affect other records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starboard.jobs.star import StarLoader, delete_loads
from starboard.model import QUARANTINED_LINES_TABLE, STAGING_TABLE, StarTable
from starboard.operators.flatten import flatten_documents, to_nested_rows
from starboard.session import run_concurrently
from starboard.sources.documents import get_corrupt_lines, parse_lines
from starboard.storage.scratch import materialize


def load_lines(lines_df: DataFrame, loader: StarLoader) -> dict[StarTable, DataFrame]:
    """Stage and load rows of ``load_id``, ``line_no`` and ``line_text``. Returns the inserted rows per star table.

    Corrupt lines go to ``quarantined_lines``. If ``loader.replace_loads`` is set, reruns create no duplicates.
    """
    warehouse = loader.warehouse
    parsed_df = materialize(
        parse_lines(lines_df.select("load_id", "line_no", "line_text"))
    )

    def stage_documents() -> DataFrame:
        return warehouse.table(STAGING_TABLE).replace(flatten_documents(parsed_df))

    def quarantine_corrupt_lines() -> DataFrame:
        table = warehouse.table(QUARANTINED_LINES_TABLE)
        with table.one_step():
            if loader.replace_loads:
                delete_loads(table, parsed_df)
            return table.append(get_corrupt_lines(parsed_df))

    run_concurrently(warehouse.spark, stage_documents, quarantine_corrupt_lines)
    return loader.load(to_nested_rows(parsed_df))
