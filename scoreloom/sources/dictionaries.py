"""Code dictionaries: JSON objects that map a code to a rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import with_column_no_inline, create_local_df
from scoreloom.functions import variants
from scoreloom.operators.skew import join_dimension, measure_bytes
from scoreloom.sources.json_objects import read_members

# Dictionaries up to this JSON size are inlined as a literal in the plan, so mapping needs no join or shuffle.
MAX_CONSTANT_BYTES = 2**20


class CodeDictionary:
    """A lookup table with one row per `code`, whose `rule_json` defines what the code maps to.

    A string or object rule outputs itself, and a list rule outputs its elements. Any other rule never fires.
    """

    def __init__(self, rules: DataFrame):
        self.rules = rules.select("code", "rule_json")

    @classmethod
    def from_mapping(
        cls, spark: SparkSession, rules: Mapping[str, Any]
    ) -> CodeDictionary:
        """Build a dictionary from rules defined inline in a flow definition or in code."""
        return cls._from_rows(
            spark, [(code, variants.compact_json(rule)) for code, rule in rules.items()]
        )

    @classmethod
    def from_json_file(cls, spark: SparkSession, path: str) -> CodeDictionary:
        """Load a dictionary from a file of any size containing one JSON object. The file is read once, eagerly."""
        if files.size(spark, path) > MAX_CONSTANT_BYTES:
            return cls(read_members(spark, path).toDF("code", "rule_json"))
        parsed = spark.read.text(path, wholetext=True).select(
            variants.parse(F.col("value")).alias("value")
        )
        rules_df = parsed.select(
            F.transform_values(
                variants.members(F.col("value")), lambda _, rule: variants.write(rule)
            )
        )
        if len(rows := rules_df.collect()) != 1 or rows[0][0] is None:
            raise ValueError(f"{path} does not hold a JSON object")
        return cls._from_rows(spark, list(rows[0][0].items()))

    @classmethod
    def _from_rows(
        cls, spark: SparkSession, rows: Sequence[tuple[str, str]]
    ) -> CodeDictionary:
        dictionary = cls(create_local_df(spark, rows, "code string, rule_json string"))
        dictionary.size_in_bytes = len(variants.compact_json(rows).encode())
        return dictionary

    @cached_property
    def entries(self) -> DataFrame:
        """The rules with their outputs: `given` (variants) and `labels` (strings only), null if a rule never fires."""
        rule = F.col("rule")
        outputs = F.when(
            variants.json_type(rule).isin("string", "object", "array"),
            variants.as_list(rule),
        )
        return (
            with_column_no_inline(
                self.rules, "rule", variants.parse(F.col("rule_json"))
            )
            .select("code", "rule_json", "rule", outputs.alias("given"))
            .withColumn("labels", F.array_compact(F.transform("given", variants.text)))
        )

    @cached_property
    def size_in_bytes(self) -> int:
        """The size of the dictionary as JSON text."""
        return measure_bytes(self.rules)

    def attach(
        self, df: DataFrame, columns: Sequence, row_id: str, how: str = "left"
    ) -> DataFrame:
        """Join `columns` from `entries` to `df` on an exact match of `code`."""
        lookup_df = self.entries.select("code", *columns)
        return join_dimension(
            df, lookup_df, ["code"], how, row_id, table_bytes=self.size_in_bytes
        )


def load_dictionary(
    spark: SparkSession,
    json_file: str | None = None,
    rules: Mapping[str, Any] | None = None,
) -> CodeDictionary:
    """Load the dictionary for a mapping step. If given, `json_file` overrides the inline `rules` entirely."""
    if json_file is None:
        return CodeDictionary.from_mapping(spark, rules)
    return CodeDictionary.from_json_file(spark, json_file)
