"""The four datasets published by the API, and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()


def record(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def walk_fields(
    schema: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every field, recursing into structs but not arrays."""
    for field in schema:
        path = (*parents, field.name)
        yield path, field.dataType
        if isinstance(field.dataType, StructType):
            yield from walk_fields(field.dataType, path)


def leaf_fields(schema: StructType) -> list[tuple[tuple[str, ...], DataType]]:
    """Return the path and type of every non-struct field."""
    return [
        (path, dtype)
        for path, dtype in walk_fields(schema)
        if not isinstance(dtype, StructType)
    ]


@dataclass(frozen=True)
class Dataset:
    """Definition of a source dataset.

    Attributes:
        name: the ``data_type`` value used in requests, the fetch log and the raw zone.
        table: the name of its bronze and silver tables.
        resource: the API endpoint template, populated from a request and its city.
        fields: the declared record schema.
        required: fields that must be non-null; records missing one are quarantined.
    """

    name: str
    table: str
    resource: str
    fields: StructType
    required: tuple[str, ...] = ()

    @property
    def bronze_schema(self) -> StructType:
        """The declared fields, followed by the ingestion time and source folder."""
        metadata_fields = record(ingestion_time=TimestampNTZType(), file_name=STRING)
        return StructType([*self.fields, *metadata_fields])


_LOCATION = record(
    latitude=STRING, longitude=STRING, street=record(id=LONG, name=STRING)
)

# Names, resources and fields match the source API.
CRIMES = Dataset(
    name="Crimes",
    table="crimes",
    resource="crimes-street/all-crime?lat={latitude}&lng={longitude}&date={year}-{month}",
    fields=record(
        id=LONG,
        persistent_id=STRING,
        category=STRING,
        context=STRING,
        location=_LOCATION,
        location_subtype=STRING,
        location_type=STRING,
        month=STRING,
        outcome_status=record(category=STRING, date=STRING),
    ),
    required=("id",),
)

SEARCHES = Dataset(
    name="Stop_and_Search",
    table="stop_searches",
    resource="stops-street?lat={latitude}&lng={longitude}&date={year}-{month}",
    fields=record(
        datetime=STRING,
        age_range=STRING,
        gender=STRING,
        involved_person=BOOLEAN,
        legislation=STRING,
        object_of_search=STRING,
        operation=STRING,
        operation_name=STRING,
        outcome=STRING,
        outcome_linked_to_object_of_search=BOOLEAN,
        outcome_object=record(id=STRING, name=STRING),
        removal_of_more_than_outer_clothing=BOOLEAN,
        location=_LOCATION,
        officer_defined_ethnicity=STRING,
        self_defined_ethnicity=STRING,
        type=STRING,
    ),
)

FORCES = Dataset(
    name="Police_Officers",
    table="police_forces",
    resource="forces/{force_id}/people",
    fields=record(
        id=STRING,
        name=STRING,
        description=STRING,
        url=STRING,
        telephone=STRING,
        engagement_methods=ArrayType(
            record(url=STRING, description=STRING, title=STRING)
        ),
    ),
)

CATEGORIES = Dataset(
    name="Crime_Categories",
    table="crime_categories",
    resource="crime-categories?date={year}-{month}",
    fields=record(url=STRING, name=STRING),
)

DATASETS = (CRIMES, SEARCHES, FORCES, CATEGORIES)
DATASET_NAMES = tuple(dataset.name for dataset in DATASETS)


def get_dataset(name: str) -> Dataset:
    """Look up a dataset by its exact name, raising ``ValueError`` if it is unknown."""
    if name not in DATASET_NAMES:
        raise ValueError(
            f"unknown dataset {name!r}; choose one of {', '.join(DATASET_NAMES)}"
        )
    return DATASETS[DATASET_NAMES.index(name)]
