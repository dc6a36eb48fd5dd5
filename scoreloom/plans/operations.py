"""Step implementations. Each class's fields are the step's parameters in a flow definition."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, ClassVar
from urllib.parse import quote

from pyspark.sql import DataFrame

from scoreloom.frames import materialize
from scoreloom.functions.conditions import check_syntax
from scoreloom.models.base import Model
from scoreloom.operators.mapping import map_codes
from scoreloom.operators.merging import MergeInput, merge
from scoreloom.operators.nesting import key_order, nest, nest_in_pages
from scoreloom.operators.reshaping import (
    filter_records,
    merge_indicators,
    swap_meta,
    to_indicators,
)
from scoreloom.operators.scoring import score, try_score
from scoreloom.operators.transforms import apply_transform, aggregate_payloads_by_key
from scoreloom.plans.environment import Environment
from scoreloom.sinks.json_files import check_compression, check_file_type, write_file
from scoreloom.sinks.outputs import quarantine_missing_keys, quarantine_unscored
from scoreloom.sources.delimited import check_file_format, load_file
from scoreloom.sources.dictionaries import CodeDictionary, load_dictionary
from scoreloom.sources.keyed_queries import KeyedQuery


class Operation(ABC):
    """Base class for the operation that a flow step performs."""

    # Whether the step reads an external source, in which case its records are already persisted.
    is_source: ClassVar[bool] = False

    # Whether the step processes each record independently and preserves extra columns.
    is_record_wise: ClassVar[bool] = False

    @property
    def gives_pages(self) -> bool:
        """Whether the output is paged, meaning that a key's list may be split across several records."""
        return False

    def for_pages(self, paged: Sequence[bool]) -> Operation:
        """Return the operation to use for `paged` inputs. Raises by default, as most steps need the complete list."""
        raise ValueError(
            "Pages can only be mapped, swapped, merged, written or turned into indicators"
        )

    @property
    def inputs(self) -> list[int]:
        """The step numbers of this step's inputs."""
        return []

    def check(self, environment: Environment) -> None:
        """Validate the step without reading any data. Raise ValueError if it cannot run."""

    @abstractmethod
    def run(
        self, inputs: Sequence[MergeInput], environment: Environment
    ) -> DataFrame | None:
        """Return the step's records, or None if it only writes a file."""

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        """Return whether the output keys are guaranteed to be unique."""
        return False

    def has_even_keys(self, inputs: Sequence[MergeInput]) -> bool:
        """Return whether the inputs imply that the output has no key skew."""
        return False


@dataclass(frozen=True)
class UnaryOperation(Operation):
    """A step that reads one upstream step and, by default, emits at most one record per input record."""

    step_number: int

    @property
    def inputs(self) -> list[int]:
        return [self.step_number]

    def run(
        self, inputs: Sequence[MergeInput], environment: Environment
    ) -> DataFrame | None:
        return self.apply(inputs[0].records, environment)

    @abstractmethod
    def apply(self, records: DataFrame, environment: Environment) -> DataFrame | None:
        """Like `run`, but for a single input."""

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return inputs[0].unique_keys

    def has_even_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return inputs[0].even_keys and not self.is_source


@dataclass(frozen=True)
class RecordOperation(UnaryOperation):
    """A step that processes each record independently."""

    is_record_wise = True


@dataclass(frozen=True)
class LoadFile(Operation):
    """Load a CSV extract. If `quarantine_folder` is set, rows with a missing key are quarantined there."""

    is_source = True

    file_name: str
    file_type: str
    common_id_field_name: str
    delimiter: str = ","
    quarantine_folder: str | None = None

    def check(self, environment: Environment) -> None:
        check_file_format(self.file_type, self.delimiter)
        environment.existing_path(self.file_name)

    def run(self, inputs: Sequence[MergeInput], environment: Environment) -> DataFrame:
        path = environment.existing_path(self.file_name)
        key = self.common_id_field_name
        snapshot = not environment.saves_steps
        records = load_file(
            environment.spark, path, key, delimiter=self.delimiter, snapshot=snapshot
        )
        default = (
            environment.quarantine_folder
            and f"{environment.quarantine_folder}/{quote(self.file_name, safe='')}"
        )
        folder = self.quarantine_folder or default
        return (
            records
            if folder is None
            else quarantine_missing_keys(records, environment.path(folder))
        )


@dataclass(frozen=True)
class LoadByQuery(Operation):
    """Load the result of a query on a named database.

    Reads run in parallel over the given `slices`, or over `partitions` equal ranges of `partition_column` (one or more
    columns). If `quarantine_folder` is set, rows with a missing key are quarantined there.
    """

    is_source = True

    external_data_connection_name: str
    sql_query: str
    common_id_field_name: str
    slices: Sequence[str] = ()
    partition_column: str | Sequence[str] | None = None
    partitions: int = 16
    quarantine_folder: str | None = None

    def check(self, environment: Environment) -> None:
        environment.connection(self.external_data_connection_name)

    def run(self, inputs: Sequence[MergeInput], environment: Environment) -> DataFrame:
        connection = environment.connection(self.external_data_connection_name)
        slices = self.slices
        if self.partition_column and not slices:
            slices = connection.slices_by(
                environment.spark,
                self.sql_query,
                self.partition_column,
                self.partitions,
            )
        records = connection.load_query(
            environment.spark, self.sql_query, self.common_id_field_name, slices
        )
        if self.quarantine_folder is None:
            return records
        return quarantine_missing_keys(
            records, environment.path(self.quarantine_folder)
        )


@dataclass(frozen=True)
class LoadById(UnaryOperation):
    """Load the query results for each input record's key. See `KeyedQuery` for the options."""

    is_source = True

    external_data_connection_name: str
    sql_query: str
    key_column: str | None = None
    order_by: Sequence[str] = ()
    limit: int | None = None
    numbered: bool = True

    @property
    def query(self) -> KeyedQuery:
        """The keyed query built from this step's parameters."""
        return KeyedQuery(
            self.sql_query, self.key_column, self.order_by, self.limit, self.numbered
        )

    def check(self, environment: Environment) -> None:
        environment.connection(self.external_data_connection_name).check(
            environment.spark, self.query
        )

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return environment.connection(self.external_data_connection_name).load_by_id(
            records, self.query
        )

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return False


@dataclass(frozen=True)
class Filter(RecordOperation):
    """Keep the records that meet a condition."""

    filter_criteria: str
    field_name: str | None = None

    def check(self, environment: Environment) -> None:
        check_syntax(environment.spark, self.filter_criteria)

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return filter_records(records, self.filter_criteria, self.field_name)


@dataclass(frozen=True)
class Nest(UnaryOperation):
    """Collect each key's records into one list, or into pages of at most `page_size` elements if set."""

    field_name: str | None = None
    page_size: int | None = None

    @property
    def gives_pages(self) -> bool:
        return self.page_size is not None

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        if self.page_size is None:
            return nest(records, self.field_name)
        return nest_in_pages(records, self.page_size, self.field_name).drop("page_no")

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return self.page_size is None


@dataclass(frozen=True)
class Summarize(UnaryOperation):
    """Aggregate each key's list of records with a user-defined function."""

    summary_name: str

    def check(self, environment: Environment) -> None:
        environment.plugins.summaries.get(self.summary_name)

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return aggregate_payloads_by_key(
            records, environment.plugins.summaries.get(self.summary_name)
        )

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return True


@dataclass(frozen=True)
class SwapMeta(RecordOperation):
    """Replace each record's payload with its metadata."""

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return swap_meta(records)

    def for_pages(self, paged: Sequence[bool]) -> Operation:
        return PagedOperation(self)


@dataclass(frozen=True)
class Merge(Operation):
    """Merge step outputs by key. Each entry is a step number, optionally paired with a field name to nest it under."""

    step_numbers: Sequence[int | Sequence]

    @property
    def inputs(self) -> list[int]:
        return [number for number, _ in self._entries()]

    def check(self, environment: Environment) -> None:
        if len(self.step_numbers) < 2:
            raise ValueError("A merge needs at least two inputs")

    def run(self, inputs: Sequence[MergeInput], environment: Environment) -> DataFrame:
        return merge(
            [
                replace(item, name=name)
                for item, (_, name) in zip(inputs, self._entries())
            ]
        )

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return inputs[0].unique_keys and inputs[1].unique_keys

    def has_even_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return all(item.even_keys for item in inputs[:2]) and any(
            item.unique_keys for item in inputs[:2]
        )

    def for_pages(self, paged: Sequence[bool]) -> Operation:
        if sum(paged) > 1 or any(paged[2:]):
            raise ValueError(
                "Pages can only be one input of a merge, the first or second, where every page counts"
            )
        return PagedOperation(self)

    def _entries(self) -> list[Sequence]:
        return [
            entry if isinstance(entry, list) else (entry, None)
            for entry in self.step_numbers
        ]


@dataclass(frozen=True)
class MapCodes(RecordOperation):
    """Map nested codes using a dictionary. A named or file-based dictionary takes precedence over inline rules."""

    fields_to_map: str | Sequence[str]
    json_file_name: str | None = None
    mapping_rules: Mapping[str, Any] | None = None
    dictionary_name: str | None = None
    field_name: str | None = None

    def check(self, environment: Environment) -> None:
        if not self.fields_to_map:
            raise ValueError("fields_to_map is empty")
        if self.dictionary_name is not None:
            environment.dictionary(self.dictionary_name)
        elif self.json_file_name is not None:
            environment.existing_path(self.json_file_name)
        elif not isinstance(self.mapping_rules, Mapping):
            raise ValueError("A mapping needs mapping_rules or a json_file_name")

    def dictionary(self, environment: Environment) -> CodeDictionary:
        """Load the named dictionary, the JSON file or the inline rules, in that order of precedence."""
        if self.dictionary_name is not None:
            return environment.dictionary(self.dictionary_name)
        json_file = self.json_file_name and environment.existing_path(
            self.json_file_name
        )
        return load_dictionary(environment.spark, json_file, self.mapping_rules)

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return map_codes(
            records, self.fields_to_map, self.dictionary(environment), self.field_name
        )

    def for_pages(self, paged: Sequence[bool]) -> Operation:
        return PagedOperation(self)


@dataclass(frozen=True)
class ToIndicators(RecordOperation):
    """Convert lists of names to indicator features."""

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return to_indicators(records)

    def for_pages(self, paged: Sequence[bool]) -> Operation:
        return AggregateIndicators(self.step_number)


@dataclass(frozen=True)
class AggregateIndicators(UnaryOperation):
    """Aggregate all pages for a key into one record of indicator features."""

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return merge_indicators(records, key_order())

    def has_unique_keys(self, inputs: Sequence[MergeInput]) -> bool:
        return True


@dataclass(frozen=True)
class PagedOperation(Operation):
    """Run an operation page by page. Its output pages must together equal its result for the complete list."""

    operation: Operation

    @property
    def inputs(self) -> list[int]:
        return self.operation.inputs

    @property
    def gives_pages(self) -> bool:
        return True

    def check(self, environment: Environment) -> None:
        self.operation.check(environment)

    def run(self, inputs: Sequence[MergeInput], environment: Environment) -> DataFrame:
        return self.operation.run(inputs, environment)


@dataclass(frozen=True)
class ApplyTransform(RecordOperation):
    """Apply a named function to each payload."""

    transformation_name: str

    def check(self, environment: Environment) -> None:
        environment.plugins.transforms.get(self.transformation_name)

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        return apply_transform(
            records, environment.plugins.transforms.get(self.transformation_name)
        )


@dataclass(frozen=True)
class Score(RecordOperation):
    """Score each payload with a named model. Unscorable records go to `quarantine_folder` if set, or fail the step."""

    model_name: str
    model_parameters: Mapping[str, Any] = field(default_factory=dict)
    quarantine_folder: str | None = None

    def check(self, environment: Environment) -> None:
        self._model(environment)

    def apply(self, records: DataFrame, environment: Environment) -> DataFrame:
        if self.quarantine_folder is None:
            return score(records, self._model(environment), self.model_name)
        results = materialize(
            try_score(records, self._model(environment), self.model_name)
        )
        return quarantine_unscored(results, environment.path(self.quarantine_folder))

    def _model(self, environment: Environment) -> Model:
        return environment.plugins.models.get(self.model_name)(self.model_parameters)


@dataclass(frozen=True)
class WriteJson(UnaryOperation):
    """Write the payloads as JSON arrays, or as one ordered file if `single_file` is set. Returns no records."""

    file_name: str
    file_type: str
    fields_to_export: Sequence[str] | None = None
    ordered: bool = False
    single_file: bool | None = None
    compression: str | None = None

    def check(self, environment: Environment) -> None:
        check_file_type(self.file_type)
        check_compression(self.compression, self._is_single(environment))

    def apply(self, records: DataFrame, environment: Environment) -> None:
        path = environment.path(self.file_name)
        options = {
            "ordered": self.ordered,
            "single_file": self._is_single(environment),
            "compression": self.compression,
        }
        write_file(records, path, fields=self.fields_to_export, **options)

    def for_pages(self, paged: Sequence[bool]) -> Operation:
        return self

    def _is_single(self, environment: Environment) -> bool:
        return (
            environment.single_files if self.single_file is None else self.single_file
        )


# Maps the step class names used in flow definitions to their implementations.
STEP_CLASSES: dict[str, type[Operation]] = {
    "Load file": LoadFile,
    "Load from DB by query": LoadByQuery,
    "Load from DB by id": LoadById,
    "Filter by": Filter,
    "Coalesce": Nest,
    "Summarize with function": Summarize,
    "Swap metadata to data": SwapMeta,
    "Merge": Merge,
    "Map with Dict": MapCodes,
    "Transform indicator list to dict": ToIndicators,
    "Transform with function": ApplyTransform,
    "Score": Score,
    "Write file": WriteJson,
}
