"""Split raw rows into valid rows, which pass every data quality assertion, and rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numbers import to_whole_number
from stormledger.functions.sql import is_in
from stormledger.functions.times import to_local_time
from stormledger.operators.checks import REPORTING_YEARS
from stormledger.operators.versions import split_duplicates
from stormledger.vocabulary import US_STATES


def validate_events(
    raw: DataFrame, years: Sequence[int] = REPORTING_YEARS
) -> tuple[DataFrame, DataFrame]:
    """Return the valid raw rows, and the rejected rows with their ``outcome``.

    Every row except the latest for its ID is a ``duplicate``. The latest is ``quarantined`` if it
    has ``failed_columns``, with no fallback to a duplicate. A begin time is required only in the
    50 states, because only the fact table asserts one.
    """
    is_us_state = is_in("state", US_STATES)
    failure_conditions = {
        "begin_datetime": F.expr(
            f"{is_us_state} AND {to_local_time('begin_date_time')} IS NULL"
        ),
        **{column: F.isnull(column) for column in ("event_id", "event_type", "state")},
        "year": ~F.expr(to_whole_number("year", "int")).isin(*years).eqNullSafe(True),
    }
    failed_columns = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    latest, duplicates = split_duplicates(raw)
    quarantined = latest.filter(failed_columns != "").withColumns(
        {"outcome": F.lit("quarantined"), "failed_columns": failed_columns}
    )
    duplicates = duplicates.withColumn("outcome", F.lit("duplicate"))
    return latest.filter(failed_columns == ""), quarantined.unionByName(
        duplicates, allowMissingColumns=True
    )
