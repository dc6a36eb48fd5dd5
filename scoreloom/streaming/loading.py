"""Streaming queries that load, assemble and monitor the parent and child feeds.

None of them uses a watermark, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.mapping import concat_in_order
from scoreloom.operators.nesting import collect_in_order
from scoreloom.sources.dictionaries import CodeDictionary
from scoreloom.streaming.feeds import RunningStream, StreamWorkspace, current_batch_time

# `line_id` is unique, so this also bounds the number of codes per page.
_LINES_PER_PAGE = 2**17


def load_without_resends(diagnoses: DataFrame, home: StreamWorkspace) -> RunningStream:
    """Deduplicate the diagnoses, which arrive in `line_id` order, and append them to a table.

    A row is a duplicate if it matches an earlier row on every column except `line_id`. Seen rows are tracked in
    Spark's keyed state, so a micro-batch never reads the table. Rows with a null `eid` are quarantined.
    """
    dedup_columns = [name for name in diagnoses.columns if name != "line_id"]
    deduplicated = (
        diagnoses.filter("eid IS NOT NULL")
        .withColumn("batch", current_batch_time())
        .groupBy(*dedup_columns)
        .agg(F.min("line_id").alias("line_id"), F.min("batch").alias("batch"))
        .filter(F.col("batch") == current_batch_time())
        .select("line_id", *dedup_columns)
    )
    table = home.table(
        "diagnoses", diagnoses.schema.toDDL(), ["line_id"], append_only=True
    )
    return RunningStream(
        table,
        [
            home.upsert(deduplicated, table),
            home.append(diagnoses.filter("eid IS NULL"), "quarantine"),
        ],
    )


def assemble_documents(
    encounters: DataFrame,
    diagnoses: DataFrame,
    home: StreamWorkspace,
    backlog: DataFrame | None = None,
) -> RunningStream:
    """Upsert one document per encounter, with the fields of its latest row and all its codes in `line_id` order.

    Both feeds share one aggregation by `eid`, so child rows are buffered in state until their parent arrives.

    `backlog` is a table of diagnoses, such as those received so far, used to detect hot keys when the job first starts.
    A hot key's codes are split into pages by `line_id` range. A micro-batch then rewrites only the pages it appends to,
    in parallel tasks, and the pages are merged on read. Paging does not change the resulting documents.
    """
    hot_keys = home.hot_keys(backlog, ["eid"])
    page = F.when(hot_keys.holds_row, F.expr(f"line_id DIV {_LINES_PER_PAGE}")).alias(
        "page"
    )
    parents = encounters.select(
        "eid", F.struct("line_id", "person_id", "drg").alias("parent")
    )
    updates = (
        parents.unionByName(
            diagnoses.select("eid", page, "line_id", "code"), allowMissingColumns=True
        )
        .filter("eid IS NOT NULL")
        .groupBy("eid", "page")
        .agg(
            F.max("parent").alias("parent"),
            collect_in_order(
                F.col("code"), F.col("line_id"), where=F.isnull("parent")
            ).alias("codes"),
        )
        .filter("parent IS NOT NULL OR page IS NOT NULL")
        .selectExpr(
            "eid",
            "page",
            "parent.person_id",
            "parent.drg",
            "if(size(codes) > 0, codes, NULL) AS codes",
        )
    )
    schema = (
        "eid bigint, page bigint, person_id string, drg string, codes array<string>"
    )
    table = home.table("documents", schema, ["eid", "page"])
    view = _merge_pages if hot_keys else lambda documents: documents.drop("page")
    return RunningStream(table, [home.upsert(updates, table)], view)


def track_code_coverage(
    diagnoses: DataFrame, dictionary: CodeDictionary, home: StreamWorkspace
) -> RunningStream:
    """Track row counts, missing key and code counts, and dictionary coverage per event-time day."""
    daily_metrics = (
        dictionary.attach(diagnoses, [F.lit(True).alias("is_known")], row_id="line_id")
        .groupBy(F.col("recorded_at").cast("date").alias("recorded_day"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(eid IS NULL) AS no_key_count"),
            F.expr("count_if(code IS NULL OR code = '') AS blank_count"),
            F.expr("count(is_known) AS known_count"),
        )
        .withColumn("coverage", F.expr("known_count / row_count"))
    )
    table = home.table("coverage", daily_metrics.schema.toDDL(), ["recorded_day"])
    return RunningStream(table, [home.upsert(daily_metrics, table)])


def _merge_pages(rows: DataFrame) -> DataFrame:
    paged_codes = (
        rows.filter("page IS NOT NULL")
        .groupBy("eid")
        .agg(concat_in_order("codes", "page").alias("paged"))
    )
    documents = rows.filter("page IS NULL").join(
        paged_codes.hint("merge"), "eid", "left"
    )
    return documents.selectExpr("eid", "person_id", "drg", "nvl(paged, codes) AS codes")
