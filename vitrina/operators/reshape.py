"""Reshaping of nested documents: paged API responses, the area tree, and
nested JSON records flattened into report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def explode_api_pages(responses: DataFrame) -> DataFrame:
    """One row per element of each response's ``items``, duplicates kept.

    ``item_pos`` is the element's place in its response.  Empty arrays give
    nothing; a NULL element gives a row whose vacancy columns are NULL.
    """
    items = responses.select("response_id", "area_id", "page",
                             F.posexplode("items").alias("item_pos", "item"))
    return items.select(
        "response_id", "area_id", "page", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.id").alias("id"),
        F.col("item.name").alias("name"),
        F.col("item.salary.from").alias("salary_from"),
        F.col("item.salary.to").alias("salary_to"),
        F.col("item.salary.currency").alias("currency"),
        F.col("item.area.id").alias("item_area_id"),
        F.col("item.employer.id").alias("employer_id"),
        F.col("item.published_at").alias("published_at"),
    )


def flatten_areas(tree: DataFrame) -> DataFrame:
    """Country and leaf-area pairs of the area tree.

    Each region contributes its cities, or itself when it has none.
    Countries without regions contribute nothing; deeper levels are ignored.
    """
    regions = tree.select(F.col("id").alias("country_id"), F.col("name").alias("country_name"),
                          F.explode("areas").alias("region"))
    cities = F.col("region.areas")
    has_cities = F.coalesce(F.size(cities), F.lit(0)) > 0
    leaves = F.when(has_cities,
                    F.transform(cities, lambda c: F.struct(c["id"].alias("id"), c["name"].alias("name"))))\
        .otherwise(F.array(F.struct(F.col("region.id").alias("id"), F.col("region.name").alias("name"))))
    flat = regions.select("country_id", "country_name", F.explode(leaves).alias("leaf"))
    return flat.select("country_id", "country_name",
                       F.col("leaf.id").alias("area_id"), F.col("leaf.name").alias("area_name"))


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their path.

    ``{"a": {"b": 1}}`` gives a column ``a.b``; arrays are kept whole.  The
    projection is generated from the schema, so it is one narrow ``select``.
    """
    def walk(schema: StructType, prefix: list[str]):
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType) and field.dataType.fields:
                yield from walk(field.dataType, path)
            else:
                ref = F.col(path[0])
                for part in path[1:]:
                    ref = ref.getField(part)
                yield ref.alias(sep.join(path))
    return df.select(*walk(df.schema, []))
