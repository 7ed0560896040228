"""The running-totals job over person rows, and its steps as separate analyses.

The job: read people ``(seq, name, age)``, keep two names compared exactly,
map each row to ``(name, age * 10)`` as a 32-bit integer, key by name and emit
a running sum per name for every kept row, printed with a label.  Products that
leave the 32-bit range are never wrapped: those rows go to a reject output with
a reason instead.  ``seq`` orders the rows, so the running values are fixed no
matter how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import labelled_pair, person_text
from tidepool.operators.keyed import place_by_key, totals
from tidepool.operators.ordered import integer_block, running_sum
from tidepool.operators.rows import add_constant, keep_in, scale_with_rejects
from tidepool.sources.tables import read_table

# Names the running-totals job keeps, and the label of its printed rows.
KEPT_NAMES = ("Wilma", "ASD")
PRINT_LABEL = "saaaaaaa"


def people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def keep_names(df: DataFrame, names: Sequence[str] = KEPT_NAMES) -> DataFrame:
    return keep_in(df, "name", names).select("seq", "name", "age")


def age_times_ten(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows with age10, overflow rejects)``; rejects keep seq, name, age and a reason."""
    kept, rejects = scale_with_rejects(df, "age", 10, "age10")
    return kept.select("seq", "name", "age10"), rejects.select("seq", "name", "age", "reason")


def running_totals(
    df: DataFrame, names: Sequence[str] = KEPT_NAMES, label: str = PRINT_LABEL
) -> tuple[DataFrame, DataFrame]:
    """The whole job on a people frame: ``(labelled running rows, rejects)``."""
    kept, rejects = age_times_ten(keep_names(df, names))
    running = running_sum(kept, "name", "age10", "seq", integer_block(kept, "seq"), peers=False)
    out = running.select(
        "seq", "name", "age10", "running_sum", labelled_pair(label, F.col("name"), F.col("running_sum")).alias("label")
    )
    return out, rejects


def print_lines(df: DataFrame, col: str) -> None:
    """Print one column of every row on the executors' standard output, partition by partition."""
    def emit(rows):
        for r in rows:
            print(r[col])

    df.select(col).foreachPartition(emit)


def run_running_totals_job(
    spark: SparkSession, folder: str, reject_path: str, label: str = PRINT_LABEL
) -> None:
    """Run the job: print labelled rows, write rejects (with reason) as Parquet to ``reject_path``."""
    out, rejects = running_totals(people(spark, folder), label=label)
    rejects.write.mode("overwrite").parquet(reject_path)
    print_lines(out, "label")


# Named analyses over a table folder, each returning a DataFrame.


def people_keep_names(spark: SparkSession, folder: str, names: Sequence[str] = KEPT_NAMES) -> DataFrame:
    return keep_names(people(spark, folder), names)


def people_age_times_ten(spark: SparkSession, folder: str) -> DataFrame:
    return age_times_ten(people(spark, folder))[0]


def people_expand_constant(spark: SparkSession, folder: str) -> DataFrame:
    return add_constant(people_age_times_ten(spark, folder), "one", 1, "int")


def people_drop_field(spark: SparkSession, folder: str) -> DataFrame:
    return people_expand_constant(spark, folder).drop("one")


def people_add_weight(spark: SparkSession, folder: str) -> DataFrame:
    return add_constant(people(spark, folder), "w", 2.0, "double")


def people_render_text(spark: SparkSession, folder: str) -> DataFrame:
    df = people(spark, folder)
    return df.select("seq", person_text(F.col("name"), F.col("age")).alias("text"))


def people_running_sum_by_name(
    spark: SparkSession, folder: str, value: str = "age", order: str = "seq"
) -> DataFrame:
    df = people(spark, folder)
    out = running_sum(df, "name", value, order, integer_block(df, order), peers=False)
    return out.select("seq", "name", "running_sum")


def people_total_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return totals(people(spark, folder), "name", "age", "total", "n")


def people_partition_by_name(spark: SparkSession, folder: str, n_partitions: int = 16) -> DataFrame:
    return place_by_key(people(spark, folder), "name", n_partitions).select("seq", "name", "age", "part")


def people_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return running_totals(people(spark, folder))[0]


def people_final_totals(spark: SparkSession, folder: str) -> DataFrame:
    kept, _ = age_times_ten(keep_names(people(spark, folder)))
    return totals(kept, "name", "age10", "total", "n_rows")


def people_overflow_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return running_totals(people(spark, folder))[1]


def people_labelled_print(spark: SparkSession, folder: str, label: str = PRINT_LABEL) -> DataFrame:
    out, _ = running_totals(people(spark, folder), label=label)
    return out.select("seq", F.col("label").alias("line"))


# DuckDB SQL over the ``people`` table stating what the analyses above return.

KEPT_PEOPLE_SQL = """
select seq, name, age from people where name in ('Wilma', 'ASD')
"""

AGE_TIMES_TEN_SQL = """
select seq, name, cast(cast(age as bigint) * 10 as integer) as age10 from people
where age is null or cast(age as bigint) * 10 between -2147483648 and 2147483647
"""

RUNNING_SUM_BY_NAME_SQL = """
select seq, name, cast(sum(age) over (partition by name order by seq
       rows between unbounded preceding and current row) as bigint) as running_sum
from people
"""

TOTAL_BY_NAME_SQL = """
select name, cast(sum(age) as bigint) as total, count(*) as n from people group by name
"""

RENDER_TEXT_SQL = """
select seq, coalesce(name, 'null') || ': age ' || coalesce(cast(age as varchar), 'null') as text from people
"""

RUNNING_TOTALS_SQL = """
with kept as (
  select seq, name, cast(age as bigint) * 10 as a10 from people where name in ('Wilma', 'ASD')
), ok as (
  select * from kept where a10 is null or a10 between -2147483648 and 2147483647
), run as (
  select seq, name, cast(a10 as integer) as age10,
         cast(sum(a10) over (partition by name order by seq rows between unbounded preceding and current row)
              as bigint) as running_sum
  from ok
)
select seq, name, age10, running_sum,
       'saaaaaaa> (' || name || ',' || coalesce(cast(running_sum as varchar), 'null') || ')' as label
from run
"""

FINAL_TOTALS_SQL = """
select name, cast(sum(a10) as bigint) as total, count(*) as n_rows from (
  select name, cast(age as bigint) * 10 as a10 from people where name in ('Wilma', 'ASD')
) where a10 is null or a10 between -2147483648 and 2147483647
group by name
"""

OVERFLOW_REJECTS_SQL = """
select seq, name, age, 'age10_overflow' as reason from people
where name in ('Wilma', 'ASD') and cast(age as bigint) * 10 not between -2147483648 and 2147483647
"""
