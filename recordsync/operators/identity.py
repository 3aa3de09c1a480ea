"""Groups of contacts that are the same person.

Contacts are linked by an equal email or by an equal name at the same account, and
links carry on from contact to contact.  Everyone who shares a value is linked to the
least id among them instead of to each other, so a value shared by very many contacts
gives one link a contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import is_blank, strip_ws
from recordsync.operators.relations import normal_email
from recordsync.operators.skew import with_key_facts
from recordsync.workspace import checkpointed


def _shared_values(contacts: DataFrame) -> DataFrame:
    """``id, value``: the values that link a contact to others, none where they are null or blank."""
    first, last = (F.lower(strip_ws(F.col(c))) for c in ("first_name", "last_name"))
    named = F.col("account_id").isNotNull() & ~is_blank(F.col("first_name")) & ~is_blank(F.col("last_name"))
    values = F.array(
        F.when(~is_blank(F.col("email")), F.array(normal_email(F.col("email")))),
        F.when(named, F.array("account_id", first, last)),
    )
    return contacts.select("id", F.explode(values).alias("value")).where("value IS NOT NULL")


def _least_reachable(links: DataFrame) -> DataFrame:
    """``id, person_id`` of every linked id; ``links`` has ``id`` and ``other``.

    Each round takes the least label among an id's neighbours and then that label's own
    label, so that labels travel twice as far from round to round.
    """
    turned = F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other")))
    links = checkpointed(links.select(F.inline(turned)).distinct())
    labels = checkpointed(links.groupBy("id").agg(F.min("other").alias("o")).select("id", F.least("id", "o").alias("label")))
    while True:
        near = links.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("label").alias("near"))
        moved = labels.join(near, "id").select("id", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("id").alias("label"), F.col("label").alias("onward"))
        moved = checkpointed(moved.join(onward, "label").select("id", "was", F.least("label", "onward").alias("label")))
        if moved.where("label <> was").isEmpty():
            return moved.select("id", F.col("label").alias("person_id"))
        labels = moved.drop("was")


def identity_groups(contacts: DataFrame) -> DataFrame:
    """``id, person_id, group_size`` of every contact.

    ``person_id`` is the least id of the contact's group in binary order.  Emails and
    names compare without outer white space and case; account ids compare exactly.
    A contact without links is a group of its own.
    """
    values = checkpointed(_shared_values(contacts))
    least = values.groupBy("value").agg(F.min("id").alias("other"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    links = with_key_facts(values, least, "value", "holders", F.xxhash64("id")).where("other <> id").select("id", "other")
    persons = contacts.select("id").join(_least_reachable(links), "id", "left")
    persons = checkpointed(persons.select("id", F.coalesce("person_id", "id").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"), F.count(F.lit(1)).alias("rows"))
    return with_key_facts(persons, sizes, "person_id", "rows", F.xxhash64("id"))
