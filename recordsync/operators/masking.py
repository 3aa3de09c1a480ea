"""Replacing personal data by values that keep records apart or together.

Equal values get equal replacements, so duplicates and joins survive; a replacement
follows from the value and a secret by a keyed hash of at least 112 bits, and nothing
stored leads back to the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import is_blank
from recordsync.operators.relations import normal_email

#: No mail reaches this domain and no call this country code: both are reserved or unassigned.
MAIL_DOMAIN = "masked.invalid"
PHONE_CODE = "+999"


def _as_name(digest: Column) -> Column:
    return F.initcap(F.translate(digest, "0123456789abcdef", "ghijklmnopabcdef"))


def _as_email(digest: Column) -> Column:
    return F.concat(digest, F.lit("@" + MAIL_DOMAIN))


def _as_phone(digest: Column) -> Column:
    halves = [F.lpad(F.conv(F.substring(digest, start, 14), 16, 10), 17, "0") for start in (1, 15)]
    return F.concat(F.lit(PHONE_CODE), *halves)


def mask_contacts(contacts: DataFrame, secret: str) -> DataFrame:
    """``contacts`` with names, emails and phones replaced and birth dates cut to the year.

    Null and blank values stay as they are.  Emails that differ only in case or outer
    white space get one replacement.  The same ``secret`` gives the same replacements.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    # From a table of one row the secret reaches the tasks without standing in plans and event logs.
    key = contacts.sparkSession.createDataFrame([(secret,)], "key string").scalar()

    def masked(name: str, value: Column, render) -> Column:
        inner = F.sha2(F.concat(key, F.lit(f"\n{name}\n"), value), 256)
        digest = F.substring(F.sha2(F.concat(key, inner), 256), 1, 32)
        return F.when(is_blank(F.col(name)), F.col(name)).otherwise(render(digest))

    return contacts.withColumns({
        "first_name": masked("first_name", F.col("first_name"), _as_name),
        "last_name": masked("last_name", F.col("last_name"), _as_name),
        "email": masked("email", normal_email(F.col("email")), _as_email),
        "phone": masked("phone", F.col("phone"), _as_phone),
        "birthdate": F.trunc("birthdate", "year"),
    })
