"""Typing of JSON values held as Spark VARIANT.

The feed is schemaless: a field may be absent, JSON ``null``, a string, a
number, a boolean, an object or an array, and the sync treats each case
differently.  ``from_json`` folds absent and ``null`` together and turns
numbers into strings, so documents are parsed to VARIANT and inspected with
these helpers instead.  Everything here is a native Spark SQL expression.

Each helper takes a SQL expression as text (a column name, a struct field such
as ``e.x``, or a lambda variable) and returns a Column built with one
``F.expr`` call; the ``*_sql`` variants return the SQL text so helpers compose
into larger expressions, for example inside ``transform`` lambdas.  Containers
are recognised by a shallow cast, so ``schema_of_variant`` (which walks the
whole value) only ever runs on scalars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def member_sql(v: str, name: str) -> str:
    """SQL for the VARIANT value of member ``name`` of ``v`` (NULL when absent)."""
    return f"variant_get({v}, '$.{name}', 'variant')"


def is_object_sql(v: str) -> str:
    return f"(try_variant_get({v}, '$', 'map<string,variant>') IS NOT NULL)"


def kind_sql(v: str) -> str:
    """SQL for one of absent, null, string, number, boolean, object, array."""
    return (
        f"(CASE WHEN {v} IS NULL THEN 'absent' "
        f"WHEN is_variant_null({v}) THEN 'null' "
        f"WHEN try_variant_get({v}, '$', 'map<string,variant>') IS NOT NULL THEN 'object' "
        f"WHEN try_variant_get({v}, '$', 'array<variant>') IS NOT NULL THEN 'array' "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN 'string' "
        f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'boolean' "
        f"ELSE 'number' END)"
    )


def text_sql(v: str) -> str:
    """SQL for a string value as it is, any other value as its JSON text, NULL for absent or null."""
    return (
        f"(CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN CAST(NULL AS STRING) "
        f"WHEN try_variant_get({v}, '$', 'map<string,variant>') IS NOT NULL "
        f"OR try_variant_get({v}, '$', 'array<variant>') IS NOT NULL THEN to_json({v}) "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') "
        f"ELSE to_json({v}) END)"
    )


def truthy_sql(v: str) -> str:
    """SQL for Python truthiness of a JSON value: false for absent, null, false, 0, "", [] and {}."""
    return (
        f"(CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN false "
        f"WHEN try_variant_get({v}, '$', 'map<string,variant>') IS NOT NULL "
        f"THEN size(try_variant_get({v}, '$', 'map<string,variant>')) > 0 "
        f"WHEN try_variant_get({v}, '$', 'array<variant>') IS NOT NULL "
        f"THEN size(try_variant_get({v}, '$', 'array<variant>')) > 0 "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') <> '' "
        f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN variant_get({v}, '$', 'boolean') "
        f"ELSE try_variant_get({v}, '$', 'double') <> 0 END)"
    )


def member(v: str, name: str) -> Column:
    """The VARIANT value of top-level member ``name`` (SQL NULL when absent)."""
    return F.expr(member_sql(v, name))


def json_kind(v: str) -> Column:
    """One of absent, null, string, number, boolean, object, array."""
    return F.expr(kind_sql(v))


def json_text(v: str) -> Column:
    """A string value as it is, any other value as its JSON text, NULL for absent or null."""
    return F.expr(text_sql(v))


def is_truthy(v: str) -> Column:
    """Python truthiness of a JSON value: false for absent, null, false, 0, "", [] and {}."""
    return F.expr(truthy_sql(v))
