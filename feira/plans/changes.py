"""Report what a run changed, or what a trial build would change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feira.operators.differences import diff_rows
from feira.storage.warehouse import Layer, Table


def report_changes(
    table: Table, keys: Sequence[str], baseline: Table | None = None
) -> DataFrame:
    """Diff a table against its previous version or a ``baseline`` table, and write to ``audit.<name>_changes``.

    The report contains keys and column names but no other values, so it is also safe for restricted tables.
    """
    current_df = table.read()
    if baseline is not None:
        baseline_df = baseline.read()
    else:
        version_number = table.versions.current().number
        baseline_df = (
            table.read(table.versions.numbered(version_number - 1))
            if version_number > 1
            else current_df.limit(0)
        )
    return table.warehouse.publish(
        Layer.AUDIT, f"{table.name}_changes", diff_rows(baseline_df, current_df, keys)
    )
