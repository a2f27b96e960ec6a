"""Spark catalog registration for warehouse tables and the SQL objects that depend on them."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.views import to_sql_literal
from tillbook.sources.warehouse import Table, Warehouse, name_of


@dataclass(frozen=True)
class SqlObject:
    """A view or function, its table dependencies, and its DDL with a ``{database}`` placeholder."""

    name: str
    kind: str
    reads: tuple[Table, ...]
    ddl: str


class DependentObjectsError(RuntimeError):
    """A table cannot be dropped without cascade: views, functions or summaries depend on it."""


def publish(
    warehouse: Warehouse,
    objects: Iterable[SqlObject],
    tables: Iterable[Table] = (),
    database: str | None = None,
) -> str:
    """Create or replace SQL objects, plus views for their dependencies and for ``tables``.

    Returns the database name. It defaults to the previously used database, or else to a name
    derived from the warehouse path, which avoids accidental name collisions between warehouses.
    """
    spark, objects = warehouse.spark, list(objects)
    default_database = (
        "shop_" + hashlib.sha256(warehouse.path.encode()).hexdigest()[:12]
    )
    database = database or warehouse.notes.get("database") or default_database
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"{database!r} is not a plain database name.")
    location = to_sql_literal(f"{warehouse.path}/_catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    warehouse.show_in(
        database, {*tables, *(table for obj in objects for table in obj.reads)}
    )
    with warehouse.transaction():
        warehouse.notes["database"] = database
        for obj in objects:
            record_dependent(warehouse, obj.name, obj.kind, obj.reads)
    for obj in objects:
        if obj.kind == "function":
            # Replacing a function would leave its old body cached in this session.
            spark.sql(f"DROP FUNCTION IF EXISTS {database}.{obj.name}")
        spark.sql(obj.ddl.format(database=database))
    return database


def materialize(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    dependencies: Iterable[Table],
    refresh: bool = False,
) -> DataFrame:
    """Materialize ``df`` as a table if it does not exist or ``refresh`` is set.

    Must be called inside a transaction.
    """
    if refresh or not warehouse.has(name):
        record_dependent(warehouse, name, "summary", dependencies)
        warehouse.replace(name, df)
    return warehouse.read(name)


def record_dependent(
    warehouse: Warehouse, name: str, kind: str, dependencies: Iterable[Table]
) -> None:
    """Record the tables that a view, function or summary depends on, for cascading drops."""
    dependents = warehouse.notes.setdefault("dependents", {})
    dependents[name] = {"kind": kind, "reads": sorted(map(name_of, dependencies))}


def drop_table(warehouse: Warehouse, table: Table, cascade: bool = False) -> None:
    """Drop a table if it exists. With ``cascade``, also drop all objects that depend on it.

    Must be called inside a transaction. Catalog entries are dropped immediately; dropping the
    data takes effect on commit.
    """
    name = name_of(table)
    dependents = warehouse.notes.get("dependents", {})
    dependent_names = sorted(
        dependent for dependent, entry in dependents.items() if name in entry["reads"]
    )
    if dependent_names and not cascade:
        raise DependentObjectsError(f"{name} is read by {', '.join(dependent_names)}.")
    for dependent in dependent_names:
        drop_table(warehouse, dependent, cascade)

    kind = dependents.pop(name, {"kind": "table"})["kind"]
    database = warehouse.notes.get("database")
    if database and warehouse.spark.catalog.databaseExists(database):
        object_type = "FUNCTION" if kind == "function" else "VIEW"
        warehouse.spark.sql(f"DROP {object_type} IF EXISTS {database}.{name}")
    if kind in ("table", "summary"):
        warehouse.drop(table)


@contextmanager
def using(spark: SparkSession, database: str) -> Iterator[None]:
    """Temporarily set the current database.

    Needed because Spark resolves table functions only by unqualified name.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
