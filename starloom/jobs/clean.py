"""The star built from cleaned sources: one row per id, so no sale counts twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import STAR_TABLE_NAMES, write_star
from starloom.operators.checks import check_report
from starloom.operators.versions import split_versions
from starloom.plans.quality import DECLARED_CHECKS
from starloom.plans.star import TABLE_DESCRIPTIONS
from starloom.sources.builds import new_build_path
from starloom.sources.raw import NATURAL_KEYS, REQUIRED_COLUMNS, raw_sources, read_table, require_columns
from starloom.sources.storage import publish_version, qualified, replace_table

#: Column that tells which of two rows with one id is the later version.
_EDITED = {"sales_orders": "LastEditedWhen", "sales_order_lines": "LastEditedWhen"}
#: Catalog names of what this job stores; the star's own tables keep theirs.
PREFIX, SET_ASIDE_TABLE, REPORT_TABLE = "clean_", "clean_set_aside_rows", "clean_quality_report"


def build_clean_star(spark: SparkSession, source_dir: str, root: str | None = None,
                     database: str | None = None) -> DataFrame:
    """Clean the raw tables, build and store the star from them, and return its fact with line ids.

    Of the rows that share an id the latest version is kept. The others go to
    ``clean_set_aside_rows`` with the reason, and the declared checks are reported
    in ``clean_quality_report``. The four tables are stored as ``clean_dim_customer``
    and so on, apart from those of the plain build.
    """
    tables, aside = {}, []
    for table, key in NATURAL_KEYS.items():
        versions = split_versions(read_table(spark, source_dir, table), key, _EDITED.get(table, "ValidFrom"))
        required = REQUIRED_COLUMNS[table] | ({"OrderLineID": "bigint"} if key == "OrderLineID" else {})
        tables[table] = require_columns(versions.kept, table, required)
        aside.append(versions.set_aside.select(F.lit(table).alias("source_table"), "*"))
    replace_table(reduce(DataFrame.unionByName, aside), SET_ASIDE_TABLE, root, database,
                  "Raw rows that the cleaned star leaves out, with their source table and the reason")

    star = write_star(spark, raw_sources(tables), path := new_build_path(spark, root))
    replace_table(check_report(star.as_dict(), DECLARED_CHECKS), REPORT_TABLE, root, database)
    for name in STAR_TABLE_NAMES:
        publish_version(spark, qualified(PREFIX + name, database), f"{path}/{name}", TABLE_DESCRIPTIONS[name])
    return star.fct_orders
