"""The data model: the exported document, the flat staged row and the star schema.

Loads, audits and repairs are written generically against ``Dimension`` and ``Fact``, so adding a table requires
a new entry here rather than new job code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ADVERT = make_struct(
    activeDays=INT, applyUrl=TEXT, id=TEXT, publicationDateTime=LONG, status=TEXT
)
APPLICANT = make_struct(age=INT, applicationDate=LONG, firstName=TEXT, lastName=TEXT)
JOB_FIELDS = ("id", "title", "company", "sector", "city")
DOCUMENT = make_struct(
    **dict.fromkeys(JOB_FIELDS, TEXT), adverts=ADVERT, applicants=ArrayType(APPLICANT)
)


def staged_column_name(parent: str, field: str) -> str:
    """Return the staging column name for a nested field: ``adverts.applyUrl`` becomes ``adverts_applyurl``."""
    return f"{parent}_{field.lower()}"


# Each staged row holds one applicant plus the columns of the parent document.
DOCUMENT_COLUMNS: dict[str, DataType] = {
    **dict.fromkeys(JOB_FIELDS, TEXT),
    **{staged_column_name("adverts", field.name): field.dataType for field in ADVERT},
}
STAGED_COLUMNS: dict[str, DataType] = {
    **DOCUMENT_COLUMNS,
    **{
        staged_column_name("applicants", field.name): field.dataType
        for field in APPLICANT
    },
}

# Declared lengths of the staged text columns, in UTF-8 bytes.
TEXT_LIMITS = {
    "id": 36,
    "title": 255,
    "company": 255,
    "sector": 255,
    "city": 255,
    "adverts_applyurl": 2500,
    "adverts_id": 36,
    "adverts_status": 8,
    "applicants_firstname": 255,
    "applicants_lastname": 255,
}

# Values outside these ranges are placeholders or entry errors. They are loaded unchanged but excluded from statistics.
PLAUSIBLE_AGES = (14, 99)
PLAUSIBLE_ACTIVE_DAYS = (1, 365)


@dataclass(frozen=True)
class Dimension:
    """An insert-only dimension.

    Its natural key has three sets of column names: ``natural_key`` in the table itself, ``staged`` in
    staging, and ``labels`` in denormalized output, where the job and advert ``id`` columns need distinct names.
    """

    name: str
    natural_key: tuple[str, ...]
    staged: tuple[str, ...]
    labels: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def is_per_document(self) -> bool:
        """Whether the dimension uses only document-level columns (no applicant columns)."""
        return set(self.staged) <= DOCUMENT_COLUMNS.keys()

    @property
    def schema(self) -> StructType:
        """The table schema. ``load_id`` is the load that inserted the member, or null in files without that column."""
        natural_key_fields = dict.fromkeys(self.natural_key, TEXT)
        return make_struct(
            **{self.key: LONG}, **natural_key_fields, insert_date=TIME, load_id=TEXT
        )


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per distinct combination of keys and measure in each load."""

    name: str
    foreign_keys: tuple[str, ...]
    date_key: str
    staged_epoch: str
    measure: str
    staged_measure: str

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions this fact references, excluding the calendar."""
        by_key = {dimension.key: dimension for dimension in DIMENSIONS}
        return tuple(by_key[key] for key in self.foreign_keys if key != self.date_key)

    @property
    def staged(self) -> tuple[str, ...]:
        """The staging columns this fact is built from."""
        natural_keys = (
            column for dimension in self.dimensions for column in dimension.staged
        )
        return (*natural_keys, self.staged_epoch, self.staged_measure)

    @property
    def is_per_document(self) -> bool:
        """Whether the fact uses only document-level columns (no applicant columns)."""
        return set(self.staged) <= DOCUMENT_COLUMNS.keys()

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(
            label for dimension in self.dimensions for label in dimension.labels
        )

    @property
    def grain(self) -> tuple[str, ...]:
        return (*self.foreign_keys, self.measure)

    @property
    def schema(self) -> StructType:
        keys = dict.fromkeys((self.key, *self.foreign_keys), LONG)
        return make_struct(
            **keys, **{self.measure: INT}, insert_date=TIME, load_id=TEXT
        )


DIM_COMPANY = Dimension(
    "dim_company",
    natural_key=("company_name", "company_sector"),
    staged=("company", "sector"),
    labels=("company_name", "company_sector"),
)
DIM_JOB = Dimension(
    "dim_job",
    natural_key=("id", "title"),
    staged=("id", "title"),
    labels=("job_id", "title"),
)
DIM_STATUS = Dimension(
    "dim_status",
    natural_key=("status",),
    staged=("adverts_status",),
    labels=("status",),
)
DIM_LOCATION = Dimension(
    "dim_location", natural_key=("city",), staged=("city",), labels=("city",)
)
DIM_ADVERT = Dimension(
    "dim_advert",
    natural_key=("id", "apply_url"),
    staged=("adverts_id", "adverts_applyurl"),
    labels=("advert_id", "apply_url"),
)
DIM_APPLICANT = Dimension(
    "dim_applicant",
    natural_key=("first_name", "last_name"),
    staged=("applicants_firstname", "applicants_lastname"),
    labels=("first_name", "last_name"),
)
DIMENSIONS = (DIM_COMPANY, DIM_JOB, DIM_STATUS, DIM_LOCATION, DIM_ADVERT, DIM_APPLICANT)

FACT_ADVERT = Fact(
    "fact_job_advert",
    foreign_keys=(
        "dim_advert_id",
        "dim_company_id",
        "dim_job_id",
        "dim_status_id",
        "dim_location_id",
        "publication_date_id",
    ),
    date_key="publication_date_id",
    staged_epoch="adverts_publicationdatetime",
    measure="active_days",
    staged_measure="adverts_activedays",
)
FACT_APPLICANT = Fact(
    "fact_job_applicant",
    foreign_keys=(
        "dim_company_id",
        "dim_job_id",
        "dim_location_id",
        "application_date_id",
        "dim_applicant_id",
    ),
    date_key="application_date_id",
    staged_epoch="applicants_applicationdate",
    measure="age",
    staged_measure="applicants_age",
)
FACTS = (FACT_ADVERT, FACT_APPLICANT)

StarTable = Dimension | Fact
STAR_TABLES: tuple[StarTable, ...] = (*DIMENSIONS, *FACTS)

# Sentinel ``load_id`` for a placeholder that replaces a deleted member. The slash avoids collisions with file names.
PLACEHOLDER = "/placeholder"

CALENDAR_TABLE = "dim_date"
STAGING_TABLE = "staged_rows"
STAGED_LINES_TABLE = "staged_lines"
QUARANTINED_LINES_TABLE = "quarantined_lines"

# Explicit table schemas, so reads skip schema inference and work on empty tables.
SCHEMAS: dict[str, StructType] = {
    "bucket_files": make_struct(file_path=TEXT, modified_at=TIME, body=TEXT),
    "posting_lines": make_struct(
        load_id=TEXT, line_no=LONG, landed_at=TIME, line_text=TEXT
    ),
    "postings": StructType(
        [*make_struct(load_id=TEXT, doc_no=LONG, landed_at=TIME), *DOCUMENT]
    ),
    STAGING_TABLE: make_struct(load_id=TEXT, **STAGED_COLUMNS),
    STAGED_LINES_TABLE: make_struct(load_id=TEXT, line_no=LONG, **STAGED_COLUMNS),
    QUARANTINED_LINES_TABLE: make_struct(
        load_id=TEXT, line_no=LONG, corrupt_record=TEXT
    ),
    CALENDAR_TABLE: make_struct(
        dim_date_id=LONG,
        fulldate=DATE,
        day_of_week=INT,
        day_of_month=INT,
        day_of_year=INT,
        week_of_year=INT,
        month=INT,
        year=INT,
        insert_date=TIME,
    ),
    **{table.name: table.schema for table in STAR_TABLES},
}

# Document delivery order. Files can arrive late and out of name order, so sort by arrival time first.
DELIVERY_ORDER = ("landed_at", "load_id", "doc_no")
