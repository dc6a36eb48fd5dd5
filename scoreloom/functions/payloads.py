"""A common interface for JSON values, with or without a known Spark schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from scoreloom.frames import with_column_no_inline
from scoreloom.functions import variants

# A Spark array cannot mix strings and numbers, so this struct represents the JSON array `[name, value]`.
PAIR_SCHEMA = "struct<pair_name:string,pair_value:double>"

# A null struct field normally represents a missing key. With this metadata, it represents JSON null instead.
ALWAYS_PRESENT = {"always_present": True}

_PAIR_OBJECT_PATTERN = r'\{"pair_name":("(?:[^"\\]++|\\.)*+"),"pair_value":([^}]++)\}'


@dataclass(frozen=True)
class Payload:
    """A JSON value in a column, together with its Spark type.

    Each method picks the cheapest expression for that type: plain field access for structs, which Spark can
    prune and push down, and variant functions otherwise. Name matching is always exact and case-sensitive.
    """

    value: Column
    dtype: DataType = VariantType()
    stored_text: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, name: str = "data") -> Payload:
        """Create a payload from a column of `df`. String columns are parsed as JSON."""
        dtype = df.schema[name].dataType
        if isinstance(dtype, StringType):
            return cls(variants.parse(F.col(name)), stored_text=F.col(name))
        return cls(F.col(name), dtype)

    @property
    def unchanged(self) -> Column:
        """The original, unparsed column."""
        return self.value if self.stored_text is None else self.stored_text

    def variant(self) -> Column:
        """Convert the value to a variant. Missing keys are omitted."""
        if isinstance(self.dtype, VariantType):
            return self.value
        if isinstance(self.dtype, (StructType, ArrayType, MapType)):
            return variants.reparse(self.json())
        return self.value.cast("variant")

    def json(self) -> Column:
        """Serialize to compact JSON with sorted keys. Return null if the value is SQL null or failed to parse."""
        if isinstance(self.dtype, (StructType, ArrayType, MapType)):
            return _to_json(
                _prepare_for_serialization(self.value, self.dtype), self.dtype
            )
        return variants.write(self.variant())

    def json_as_stored(self) -> Column:
        """Return the stored JSON text unparsed if available, otherwise serialize with `json`."""
        return self.json() if self.stored_text is None else self.stored_text

    def text(self) -> Column:
        """Return the value if it is a string, otherwise null."""
        if isinstance(self.dtype, VariantType):
            return variants.text(self.value)
        return (
            self.value
            if isinstance(self.dtype, StringType)
            else F.lit(None).cast("string")
        )

    def number(self) -> Column:
        """Return the value as a double if it is numeric, otherwise null."""
        if isinstance(self.dtype, VariantType):
            return variants.number(self.value)
        return (
            self.value if isinstance(self.dtype, NumericType) else F.lit(None)
        ).cast("double")

    def is_filled(self) -> Column:
        """Return true unless the value is SQL null or JSON null."""
        if isinstance(self.dtype, VariantType):
            return self.value.isNotNull() & ~F.is_variant_null(self.value)
        return self.value.isNotNull()

    def member(self, name: str) -> Payload:
        """Return the named field, or SQL null if it is missing or the value is not an object."""
        if isinstance(self.dtype, StructType) and name in self.dtype.names:
            return Payload(
                _get_field(self.value, self.dtype, name), self.dtype[name].dataType
            )
        if isinstance(self.dtype, MapType):
            return Payload(self.value[name], self.dtype.valueType)
        if isinstance(self.dtype, VariantType):
            return Payload(variants.member(self.value, name))
        return Payload(F.lit(None).cast("variant"))

    def at(self, path: Sequence[str]) -> Payload:
        """Return the nested value at the given key path."""
        return self.member(path[0]).at(path[1:]) if path else self

    def keys(self) -> Column:
        """Return the object's keys, or null if the value is not an object."""
        if isinstance(self.dtype, StructType):
            required_keys = always_present(self.dtype)
            present_keys = [
                F.when(self.member(key).value.isNotNull() | (key in required_keys), key)
                for key in self.dtype.names
            ]
            return F.when(
                self.value.isNotNull(), F.array_compact(F.array(*present_keys))
            )
        if isinstance(self.dtype, MapType):
            return F.map_keys(self.value)
        if isinstance(self.dtype, VariantType):
            return F.map_keys(self.value.try_cast("map<string,boolean>"))
        return F.lit(None).cast("array<string>")

    def map_elements(self, func: Callable[[Payload], Column]) -> Column:
        """Apply `func` to each array element. Return null if the value is not an array."""
        if isinstance(self.dtype, ArrayType):
            items, item_type = self.value, self.dtype.elementType
        elif isinstance(self.dtype, VariantType):
            items, item_type = variants.elements(self.value), VariantType()
        else:
            items, item_type = F.lit(None).cast("array<variant>"), VariantType()
        return F.transform(items, lambda item: func(Payload(item, item_type)))

    def as_type(self, dtype: DataType) -> tuple[Column, Column]:
        """Return the value as `dtype`, without type coercion, and a flag for a type mismatch at any depth.

        Missing, null and mismatched values become null, and fields not in `dtype` are dropped.
        """
        mismatches = []
        if isinstance(dtype, StructType):
            values, mismatches = zip(
                *(self.member(field.name).as_type(field.dataType) for field in dtype)
            )
            value = F.when(
                self.keys().isNotNull(),
                F.struct(*(col.alias(n) for col, n in zip(values, dtype.names))),
            )
        elif isinstance(dtype, ArrayType):
            value = self.map_elements(
                lambda element: element.as_type(dtype.elementType)[0]
            )
            mismatches = [
                F.array_max(
                    self.map_elements(
                        lambda element: element.as_type(dtype.elementType)[1]
                    )
                )
            ]
        elif is_same_type(dtype, self.dtype):
            value = self.value
        elif isinstance(dtype, StringType):
            value = self.text()
        elif isinstance(dtype, BooleanType):
            value = F.when(
                variants.json_type(self.variant()) == "boolean",
                self.variant().cast(dtype),
            )
        elif isinstance(dtype, NumericType):
            is_compatible = (
                self.number() % 1 == 0
                if isinstance(dtype, IntegralType)
                else self.number().isNotNull()
            )
            value = F.when(is_compatible, self.variant().try_cast(dtype))
        else:
            raise ValueError(f"A payload cannot be read as {dtype.simpleString()}")
        has_mismatch = reduce(or_, mismatches, self.is_filled() & value.isNull())
        return value, F.coalesce(has_mismatch, F.lit(False))

    def wrapped(self, name: str | None) -> Payload:
        """Wrap the value as `{name: value}`, or return it unchanged if `name` is None. SQL null stays null."""
        if name is None:
            return self
        wrapper = F.when(self.value.isNotNull(), F.struct(self.value.alias(name)))
        return Payload(wrapper, StructType([StructField(name, self.dtype)]))

    def only(self, names: Sequence[str]) -> Payload:
        """Select the given top-level keys from an object. Non-object values are returned unchanged."""
        if isinstance(self.dtype, StructType) and (
            selected_fields := [f for f in self.dtype if f.name in names]
        ):
            cols = [
                self.member(field.name).value.alias(field.name, metadata=field.metadata)
                for field in selected_fields
            ]
            return Payload(
                F.when(self.value.isNotNull(), F.struct(*cols)),
                StructType(selected_fields),
            )

        def select_keys(value: Column) -> Column:
            filtered_map = F.map_filter(
                variants.members(value), lambda key, _: key.isin(list(names))
            )
            return F.coalesce(F.to_variant_object(filtered_map), value)

        return Payload(variants.bind(self.variant(), select_keys))

    def overlaid_with(self, other: Payload) -> Payload:
        """Merge two objects, with `other` taking precedence on key conflicts. Other values are concatenated.

        The merge is shallow. If either value is SQL null, the result is this payload's value.
        """
        merged_type = merge_struct_types([self.dtype, other.dtype])
        # A struct field cannot represent both a JSON null from `other` and a missing key when `other` is SQL null.
        if merged_type is not None and always_present(other.dtype) <= always_present(
            self.dtype
        ):

            def merge_field(name: str) -> Column:
                values = [
                    payload.member(name).value
                    for payload in (other, self)
                    if name in payload.dtype.names
                ]
                if name in always_present(other.dtype):
                    return F.when(other.value.isNotNull(), values[0]).otherwise(
                        values[1]
                    )
                return F.coalesce(*values)

            merged = F.struct(
                *(
                    merge_field(field.name).alias(field.name, metadata=field.metadata)
                    for field in merged_type
                )
            )
            return Payload(F.when(self.value.isNotNull(), merged), merged_type)
        if isinstance(self.dtype, ArrayType) and is_same_type(self.dtype, other.dtype):
            return Payload(
                F.coalesce(F.concat(self.value, other.value), self.value), self.dtype
            )
        return Payload(
            variants.bind(
                F.array(self.variant(), other.variant()),
                lambda v: variants.overlay(v[0], v[1]),
            )
        )


def parse_json_column(df: DataFrame, name: str = "data") -> DataFrame:
    """Parse a JSON string column into a variant, for steps that access the value more than once."""
    if isinstance(df.schema[name].dataType, StringType):
        return with_column_no_inline(df, name, variants.parse(F.col(name)))
    return df


def always_present(dtype: StructType) -> set[str]:
    """Return the names of fields where null represents JSON null rather than a missing key."""
    return {
        field.name
        for field in dtype
        if ALWAYS_PRESENT.items() <= field.metadata.items()
    }


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def merge_struct_types(dtypes: Sequence[DataType]) -> StructType | None:
    """Merge struct schemas. Return None if any type is not a struct or their fields conflict."""
    if not all(isinstance(dtype, StructType) for dtype in dtypes):
        return None
    fields: dict[str, StructField] = {}
    for field in (field for dtype in dtypes for field in dtype):
        # Spark field names are case-insensitive, while JSON keys are case-sensitive.
        existing = fields.setdefault(
            field.name.lower(),
            StructField(field.name, field.dataType, True, field.metadata),
        )
        if existing.name != field.name or not is_same_type(
            existing.dataType, field.dataType
        ):
            return None
    return StructType(list(fields.values()))


def sort_by_field(structs: Column, field: str) -> Column:
    """Sort an array of structs by one field; the other fields need not be comparable."""
    return F.array_sort(
        structs,
        lambda a, b: F.when(a[field] < b[field], -1)
        .when(a[field] > b[field], 1)
        .otherwise(0),
    )


def _get_field(value: Column, dtype: StructType, name: str) -> Column:
    if sum(field_name.lower() == name.lower() for field_name in dtype.names) == 1:
        return value.getField(name)
    positional_schema = StructType(
        [StructField(f"f{index}", field.dataType) for index, field in enumerate(dtype)]
    )
    return value.cast(positional_schema).getField(f"f{dtype.names.index(name)}")


def _to_json(value: Column, dtype: DataType) -> Column:
    options = {
        "ignoreNullFields": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    text = F.to_json(value, options)
    text = variants.restore_numbers(text) if "variant" in dtype.simpleString() else text
    return (
        F.regexp_replace(text, _PAIR_OBJECT_PATTERN, "[$1,$2]")
        if PAIR_SCHEMA in dtype.simpleString()
        else text
    )


def _is_serialization_ready(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        is_ready = dtype.names == sorted(dtype.names) and not always_present(dtype)
        return is_ready and all(
            _is_serialization_ready(field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType):
        return _is_serialization_ready(dtype.elementType)
    return not isinstance(dtype, MapType)


def _prepare_for_serialization(value: Column, dtype: DataType) -> Column:
    """Sort keys and pair each always-present field with a same-named field that emits JSON null when it is null."""
    if _is_serialization_ready(dtype):
        return value
    if isinstance(dtype, StructType):
        fields, required_keys = [], always_present(dtype)
        for name in sorted(dtype.names):
            field_value = _get_field(value, dtype, name)
            fields.append(
                _prepare_for_serialization(field_value, dtype[name].dataType).alias(
                    name
                )
            )
            if name in required_keys:
                fields.append(
                    F.when(field_value.isNull(), F.expr("parse_json('null')")).alias(
                        name
                    )
                )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda item: _prepare_for_serialization(item, dtype.elementType)
        )
    entries = F.map_entries(
        F.transform_values(
            value, lambda _, item: _prepare_for_serialization(item, dtype.valueType)
        )
    )
    return F.map_from_entries(sort_by_field(entries, "key"))
