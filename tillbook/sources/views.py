"""Catalog views that expose warehouse tables by name.

A view references the directories of one table version, so it must be redefined for each new
version. The mapping from views to warehouses is stored in the catalog's database properties. This
lets a commit also find views published by downstream targets, and means that publishing never
writes to a source.
"""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_PUBLICATION_PROPERTY = "tillbook.publication"


class Publication(NamedTuple):
    """The published ``tables`` of a target warehouse, resolved against its source.

    ``follows`` lists the paths of all warehouses whose commits affect those tables.
    """

    target: str
    source: str | None
    follows: list[str]
    tables: list[str]


def get_publications(spark: SparkSession) -> dict[str, Publication]:
    """Return the publications in the session's catalog, keyed by database name."""
    catalog = spark._jsparkSession.sessionState().catalog()
    databases = catalog.listDatabases().mkString(" ").split()
    properties = {
        name: catalog.getDatabaseMetadata(name).properties().get(_PUBLICATION_PROPERTY)
        for name in databases
    }
    return {
        name: Publication(*json.loads(prop.get()))
        for name, prop in properties.items()
        if prop.isDefined()
    }


def record(spark: SparkSession, database: str, publication: Publication) -> None:
    json_literal = to_sql_literal(json.dumps(publication))
    spark.sql(
        f"ALTER DATABASE {database} SET DBPROPERTIES ('{_PUBLICATION_PROPERTY}' = {json_literal})"
    )


def point(spark: SparkSession, view: str, ddl: str, folders: list[str]) -> None:
    """Create or replace a view with the given schema over a list of Parquet directories."""
    types = {
        field.name: field.dataType.simpleString() for field in StructType.fromDDL(ddl)
    }
    columns = ", ".join(
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in types.items()
    )
    empty_relation = (
        f"(SELECT {', '.join(f'NULL AS `{name}`' for name in types)} LIMIT 0)"
    )
    relations = [f"parquet.`{folder}`" for folder in folders] or [empty_relation]
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {relation}" for relation in relations
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
