"""Copying an organisation's records into an empty target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync import workspace
from recordsync.operators import migrate as M
from recordsync.sources.tables import read_table

# Copied objects: table, and the key prefix that the service gives the object's ids.
OBJECTS = {
    "Account": ("accounts", "001"),
    "Contact": ("contacts", "003"),
    "Opportunity": ("opportunities", "006"),
    "Task": ("activities", "00T"),
}
REFERENCES = {"Account": "parent_id", "Contact": "account_id", "Opportunity": "account_id", "Task": "what_id"}
# Columns of the id map, and those that hold them while references are moved.
LINKS = {
    "source_id": "id", "new_id": "_new_id", "related_source_id": "_related_source", "related_id": "_related",
    "who_source_id": "_who_source", "who_id": "_who",
}


def migrate_org(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new ids of every copied record and of the records it refers to.

    Deleted records stay behind.  The four target tables and the id map are written.
    """
    out = workspace.run_dir(spark, "migrate_org")
    sources = {name: read_table(spark, folder, table) for name, (table, _) in OBJECTS.items()}
    old_ids = None
    for records in sources.values():
        old_ids = records.select("id") if old_ids is None else old_ids.unionByName(records.select("id"))
    live = {name: df.where(~F.col("is_deleted")) if "is_deleted" in df.columns else df for name, df in sources.items()}
    ids = {
        name: workspace.written(M.assign_ids(live[name], prefix, old_ids), f"{out}/ids/{name}")
        for name, (_, prefix) in OBJECTS.items()
    }
    opportunities = ids["Opportunity"].join(ids["Account"], "source_id", "left_anti")
    referred = {name: ids["Account"] for name in OBJECTS} | {"Task": ids["Account"].unionByName(opportunities)}

    # References are moved on ids alone; each whole record is shuffled once, to meet its new ids.
    for name, records in live.items():
        own = ids[name].select(F.col("source_id").alias("id"), F.col("new_id").alias("_new_id"))
        known = records.select("id", REFERENCES[name], *(["who_id"] if name == "Task" else [])).join(own, "id")
        known = M.move_reference(known, REFERENCES[name], referred[name], "_related_source", "_related")
        changed = {"id": "_new_id", REFERENCES[name]: "_related"}
        if name == "Task":
            known = M.move_reference(known, "who_id", ids["Contact"], "_who_source", "_who")
            changed["who_id"] = "_who"
        else:
            known = known.withColumns({"_who_source": F.lit(None).cast("string"), "_who": F.lit(None).cast("string")})
        links = known.select(*[F.col(column).alias(link) for link, column in LINKS.items()])
        links = workspace.written(links, f"{out}/id_map/object_name={name}")
        new = links.select(F.col("source_id").alias("id"), *[F.col(link).alias(LINKS[link]) for link in ("new_id", "related_id", "who_id")])
        workspace.written(M.copied(records.join(new, "id"), changed), f"{out}/target/{OBJECTS[name][0]}")
    schema = ", ".join(f"{column} string" for column in ("object_name", *LINKS))
    return spark.read.schema(schema).parquet(f"{out}/id_map").select("object_name", *LINKS)
