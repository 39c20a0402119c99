"""Senders that are one person behind typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.operators.components import connected_components
from inkwell.sources.tables import written

#: Longest address whose spellings with two edits are listed; their number grows with its square.
LISTED_CHARS = 48

# Every way to make up to two edits in ``email``, an edit leaving a character out or masking it.  Two
# addresses are at most two edits apart if they have a spelling in common and their edits for it, a
# shared mask counted once, are at most two.  ``near`` spellings may be paired with each other, ``far``
# ones only with near ones of the same kind.
def _spelling(kind: str, near: str, text: str) -> str:
    return f"named_struct('kind', {kind}, 'near', {near}, 'spelling', {text})"


_BEFORE, _AFTER = "substr(email, 1, i - 1)", "substr(email, i + 1)"
_ONE = f"""
    flatten(transform(sequence(1, length(email)), i -> array(
        {_spelling("'plain'", "true", f"{_BEFORE} || {_AFTER}")},
        {_spelling("'masked'", "true", f"{_BEFORE} || '\\0' || {_AFTER}")})))"""
_MARKS = ", ".join(f"named_struct('a', {a}, 'b', {b})" for a in ("''", "'\\0'") for b in ("''", "'\\0'"))
_TWO = f"""
    flatten(flatten(transform(sequence(1, length(email) - 1), i -> transform(sequence(i + 1, length(email)), j ->
        transform(array({_MARKS}), m -> {_spelling(
            "element_at(array('whole', 'masked', 'masked twice'), length(m.a || m.b) + 1)",
            "length(m.a || m.b) = 2",
            f"{_BEFORE} || m.a || substr(email, i + 1, j - i - 1) || m.b || substr(email, j + 1)",
        )})))))"""
_SPELLINGS = f"""
    concat(array({_spelling("'plain'", "true", "email")}, {_spelling("'whole'", "true", "email")}),
        CASE WHEN length(email) > 0 THEN {_ONE} ELSE array() END,
        CASE WHEN length(email) > 1 THEN {_TWO} ELSE array() END)"""


def typing_links(people: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join addresses of one name that are at most two edits apart.

    ``people`` has distinct rows of ``name`` and ``email``.  Addresses meet at a common spelling, where
    each is linked to one of them, so a name with very many addresses makes no pairs of them all.  Only
    addresses of more than ``LISTED_CHARS`` characters are compared with each long one of their name.
    """
    several = people.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    shared = people.join(several, "name")
    spelled = shared.where(F.length("email") <= LISTED_CHARS).select(
        "name", "email", F.explode(F.expr(_SPELLINGS)).alias("s")
    ).select("name", "email", "s.*")
    hubs = (
        spelled.groupBy("name", "kind", "spelling")
        .agg(F.min(F.when(F.col("near"), F.col("email"))).alias("b"), F.min("email").alias("least"), F.max("email").alias("most"))
        .where("b IS NOT NULL AND least < most")
        .drop("least", "most")
    )
    met = spelled.join(hubs, ["name", "kind", "spelling"]).select(F.col("email").alias("a"), "b")
    long = shared.where(F.length("email") > LISTED_CHARS).select("name", F.col("email").alias("b"))
    compared = (
        shared.where(F.length("email") > LISTED_CHARS - 2)
        .join(long, "name")
        .where((F.abs(F.length("email") - F.length("b")) <= 2) & (F.levenshtein("email", "b", 2) >= 0))
        .select(F.col("email").alias("a"), "b")
    )
    return met.union(compared).where("a <> b").distinct()


def _key(text: str) -> Column:
    """Text without surrounding white space, with A-Z in lower case."""
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sender_identity_groups(envelopes: DataFrame) -> DataFrame:
    """Each sender with the group of senders that are the same person.

    Senders (exact pairs of name and address) belong together if their addresses are equal but for case
    and surrounding white space, or if their names are, and their addresses at most two edits apart;
    groups join all that are linked through others.  Envelopes without an address are left out, and
    senders without a name are known by their address alone.
    """
    senders = written(
        envelopes.where(F.col("sender_email").isNotNull())
        .groupBy("sender_name", "sender_email")
        .agg(F.count("*").alias("total_sent"), F.count_if(F.col("status") == "completed").alias("completed"))
        .withColumns({"name": _key("sender_name"), "email": _key("sender_email")})
    )
    people = senders.where("name <> ''").select("name", "email").distinct()
    groups = connected_components(typing_links(people))
    grouped = senders.join(groups, senders["email"] == groups["node"], "left").withColumn(
        "group_email", F.coalesce("component", "email")
    )
    totals = grouped.groupBy("group_email").agg(
        F.count("*").alias("group_senders"),
        F.sum("total_sent").alias("group_sent"),
        F.sum("completed").alias("group_completed"),
    )
    return grouped.join(totals, "group_email").select(
        "sender_name", "sender_email", "total_sent", "group_email", "group_senders", "group_sent", "group_completed"
    )
