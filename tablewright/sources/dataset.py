"""Datasets: databases of Parquet tables in the session's catalog."""

import json
import logging
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import (
    ProtectedDatasetError,
    SchemaMismatchError,
    TableExistsError,
    TableMissingError,
    require_no_rows,
)
from tablewright.operators.dedup import union_with_source
from tablewright.operators.grouping import count_rows
from tablewright.schemas import Schema, as_struct, conform_to_schema
from tablewright.sources import files
from tablewright.sources.journal import Journal
from tablewright.sources.text import write_records

_REPLACEMENTS = "_replacements"
_VERSIONS = "_versions"

_log = logging.getLogger(__name__)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _read_stored_schema(spark: SparkSession, folder: str) -> Schema:
    """Infer a folder's Parquet schema, or return a placeholder if the writer failed before completing any file."""
    try:
        return spark.read.parquet(folder).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return "unwritten string"


@dataclass(frozen=True)
class Dataset:
    """A named group of tables. Nothing outside the dataset's own folder is ever written or dropped.

    A new dataset is created at ``<parent_folder>/<name>.db``, by default under the warehouse directory.

    A table is replaced by writing a new version to a separate folder and then updating the catalog, so a failed
    write leaves it unchanged. Earlier versions are retained for active readers (see `folders_in_use`), except that
    a schema change makes the catalog drop the old table.
    """

    spark: SparkSession
    name: str
    parent_folder: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, parent_folder: str | None = None
    ) -> Self:
        """Open a dataset, recovering any tables written by an earlier process.

        Without a metastore each process starts with an empty catalog, so the tables found in the
        dataset's folder are registered again.
        """
        dataset = cls(spark, name, parent_folder)
        folder = dataset._default_location()
        if not dataset.exists() and files.exists(spark, folder):
            dataset.create()
            for table, path in dataset._stored_tables().items():
                dataset.attach(table, path, _read_stored_schema(spark, path))
        return dataset

    def exists(self) -> bool:
        """Return whether the dataset exists in the catalog."""
        return self.spark.catalog.databaseExists(_quote_identifier(self.name))

    def location(self) -> str:
        """Return the storage location of an existing dataset."""
        return unquote(
            self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri
        )

    def create(self) -> Self:
        """Create the dataset if it does not exist."""
        if not self.exists():
            self._create_at(self._default_location())
        return self

    def reset(self, *, protect: "Dataset") -> None:
        """Drop the dataset and recreate it empty. Raise `ProtectedDatasetError` if that would affect ``protect``."""
        self.require_apart_from(protect)
        if not self.exists():
            self.create()
            return
        location = self.location()
        protected_paths = [protect.location(), *protect.folders_in_use()]
        if any(files.is_within(self.spark, path, location) for path in protected_paths):
            raise ProtectedDatasetError(
                f"dropping {self.name} would remove files of {protect.name}"
            )
        _log.info("Dropping and recreating dataset %s", self.name)
        self.spark.sql(f"DROP DATABASE {_quote_identifier(self.name)} CASCADE")
        self._create_at(location)

    def require_apart_from(self, source: "Dataset") -> None:
        """Raise `ProtectedDatasetError` if this output dataset is also the job's input."""
        if self.name.lower() == source.name.lower():
            raise ProtectedDatasetError(
                f"{source.name} is the job's input and cannot be its output too"
            )

    def qualified(self, table: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def tables(self) -> list[str]:
        """Return the sorted names of the dataset's tables and views."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in the dataset."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def require_absent(self, *tables: str) -> None:
        """Raise `TableExistsError` if any of the tables exist."""
        existing_tables = [table for table in tables if self.has(table)]
        if existing_tables:
            raise TableExistsError(
                f"{self.name} already holds {', '.join(existing_tables)}"
            )

    def require_present(self, *tables: str) -> None:
        """Raise `TableMissingError` if any of the tables are missing."""
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables:
            raise TableMissingError(f"{self.name} lacks {', '.join(missing_tables)}")

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(table))

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` for each ``table_name`` in the dataset."""
        return union_with_source(
            {
                table: count_rows(self.read(table), "row_count")
                for table in self.tables()
            },
            "table_name",
        )

    def folders_in_use(self) -> list[str]:
        """Return the current table locations. Earlier versions can be deleted once their readers have finished."""
        return list(filter(None, map(self._table_location, self.tables())))

    def attach(self, table: str, path: str, schema: Schema) -> None:
        """Register Parquet files as a table if not already registered. Files outside the dataset are read-only."""
        location = files.qualified(self.spark, path)
        if self.has(table) and self._table_location(table) == location:
            return
        self.require_absent(table)
        self.spark.catalog.createTable(
            self.qualified(table), location, "parquet", as_struct(schema)
        )

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view, whose SQL is evaluated each time it is read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def create_table(
        self, table: str, df: DataFrame, *, overwrite: bool = False
    ) -> DataFrame:
        """Save a DataFrame as a table and return it. An existing table is an error unless ``overwrite`` is set."""
        if not overwrite:
            self.require_absent(table)
        if self.has(table) or self._replacements(table).last_number():
            self._replace(table, df)
        else:
            self._add(table, df)
        _log.info("Stored table %s.%s", self.name, table)
        return self.read(table)

    def overwrite_table(
        self,
        table: str,
        df: DataFrame,
        schema: Schema,
        *,
        quarantine: str | None = None,
    ) -> DataFrame:
        """Create or overwrite a table, enforcing the declared schema, and return it.

        Invalid rows are written to the new folder ``quarantine``, or fail the write if none is given.
        A missing column always fails the write. A rejected or failed write leaves the table unchanged.
        """
        accepted_df, rejected_df = conform_to_schema(df, schema)
        if quarantine is None:
            require_no_rows(rejected_df, f"rows do not fit the schema of {table}")
        else:
            write_records(rejected_df, quarantine)
        return self.create_table(table, accepted_df, overwrite=True)

    def insert(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return the table. Omitted columns are set to null."""
        self._require_own(table)
        unknown_columns = sorted(set(df.columns) - set(self.read(table).columns))
        if unknown_columns:
            raise SchemaMismatchError(f"{table} has no columns {unknown_columns}")
        self.spark.sql(
            f"INSERT INTO {self.qualified(table)} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )
        return self.read(table)

    def create_or_append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return it."""
        return (
            self.insert(table, df) if self.has(table) else self.create_table(table, df)
        )

    def _add(self, table: str, df: DataFrame) -> None:
        """Register the table before writing, so that a killed run leaves a table to overwrite, not orphaned files."""
        self.spark.catalog.createTable(
            self.qualified(table), source="parquet", schema=df.schema
        )
        try:
            df.write.insertInto(self.qualified(table))
        except Exception:
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            raise

    def _replace(self, table: str, df: DataFrame) -> None:
        if is_registered := self.has(table):
            self._require_own(table)
        version_path = f"{_VERSIONS}/{uuid4().hex}/{table.lower()}"
        folder = f"{self.location()}/{version_path}"
        df.write.parquet(folder)

        journal = self._replacements(table)
        journal.write(journal.last_number() + 1, {"folder": version_path})
        if is_registered and self.read(table).dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET LOCATION :folder",
                {"folder": folder},
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            self.attach(table, folder, df.schema)

    def _replacements(self, table: str) -> Journal:
        """Return the table's replacement journal, used to find the latest version without a metastore."""
        return Journal(self.spark, f"{self.location()}/{_REPLACEMENTS}/{table.lower()}")

    def _stored_tables(self) -> dict[str, str]:
        """Map each table stored in the dataset's folder to its current location."""
        root = self.location()
        folders = {
            table: f"{root}/{table}"
            for table in files.list_visible_subfolders(self.spark, root)
        }
        if files.exists(self.spark, f"{root}/{_REPLACEMENTS}"):
            for table in files.list_visible_subfolders(
                self.spark, f"{root}/{_REPLACEMENTS}"
            ):
                journal = self._replacements(table)
                if latest_version := journal.last_number():
                    folders[table] = f"{root}/{journal.read(latest_version)['folder']}"
        return {
            table: folder
            for table, folder in folders.items()
            if files.exists(self.spark, folder)
        }

    def _require_own(self, table: str) -> None:
        location = self._table_location(table)
        if location is None or not files.is_within(
            self.spark, location, self.location()
        ):
            raise ProtectedDatasetError(
                f"{table} is not stored in {self.name} and can only be read"
            )

    def _default_location(self) -> str:
        parent = self.parent_folder or self.spark.conf.get("spark.sql.warehouse.dir")
        return files.qualified(self.spark, f"{parent}/{self.name.lower()}.db")

    def _create_at(self, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION :folder",
            {"folder": location},
        )

    def _table_location(self, table: str) -> str | None:
        """Return a table's storage location, or None for a view."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
        ).first()[0]
        location = json.loads(details).get("location")
        return location and files.qualified(self.spark, location)
