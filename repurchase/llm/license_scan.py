"""License scans by canonical digests.

A text is brought to one form (lower case, one spelling of words that licenses spell in
several ways, no copyright lines, no punctuation) and its digest is looked up among those
of known licenses. The whole text is looked up, and each of its lines for the one-line
notices that documents carry. "All rights reserved" often stands between a license's title
and its terms, so the whole text is compared without it; as a line it is a notice.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.llm.texts import broadcast_if_small, checkpointed, id_and_text, read_table

#: Spellings that licenses use for one another, each with the one that is kept.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "whilst": "while",
    "http://": "https://",
}

RESERVED = "all rights reserved"

#: Starts a copyright line; in the terms of a license other words follow, wherever its lines break.
_COPYRIGHT = (
    r"(?:copyright\b(?!\W+(?:also|and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|licenses?|like|line|notices?|of|on|or"
    r"|owners?|ownership|patent|permission|resulting|statements?|the (?:library|software)|those|treaty)\b)"
    r"|©|\(c\)(?!\W+(?:representations|under|you)\b))"
)
#: Where the Free Software Foundation was when a copy was made.
_ADDRESS = r" (?:675 mass ave|59 temple place|51 franklin st(?:reet)?)\b.{0,50}? usa\b"
_END = "END OF TERMS AND CONDITIONS"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without copyright lines and empty ones.

    A line that reserves all rights, alone or after a copyright, is kept as ``RESERVED``.
    """
    text = F.lower(text)
    for spelling, kept in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(kept))
    reserved = rf"^\W*(?:{_COPYRIGHT}.*)?{RESERVED}\b.*"
    lines = F.transform(F.split(text, "[\r\n]+"), lambda line: F.regexp_replace(line, reserved, RESERVED))
    lines = F.filter(lines, lambda line: ~line.rlike(rf"^\W*{_COPYRIGHT}"))
    lines = F.transform(lines, lambda line: F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))
    return F.filter(lines, lambda line: line != "")


def _digests(rows: DataFrame, *kept: str) -> DataFrame:
    """``kept``, the ``digest`` of the whole canonical text without ``RESERVED`` (null if nothing is left) and those of its lines."""
    terms = F.array_remove("lines", RESERVED)
    whole = F.regexp_replace(F.concat(F.lit(" "), F.array_join(terms, " ")), _ADDRESS, "")
    return rows.select(*kept, canonical_lines(F.col("text")).alias("lines")).select(
        *kept,
        F.when(F.size(terms) > 0, F.xxhash64(F.substr(whole, F.lit(2)))).alias("digest"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("line_digests"),
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licenses and notices that come with the library.

    Texts with advice on their use after the terms are also known without it.
    """
    folder = Path(__file__).parent / "licenses"
    rows = [(file.stem, file.read_text()) for file in sorted(folder.glob("*.txt")) if file.stem != "notices"]
    rows += [(name, text[:end]) for name, text in rows for end in (text.find(_END), text.find(_END) + len(_END)) if _END in text]
    rows += [tuple(line.split(": ", 1)) for line in (folder / "notices.txt").read_text().splitlines()]
    return spark.createDataFrame(rows, "license string, text string")


def license_scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``digest``, ``license`` of the whole text and ``notices`` of its lines.

    ``license`` is null unless the whole text is a license in ``known`` (``license``, ``text``);
    ``notices`` lists the licenses whose whole text is one of its lines, sorted, each once. Null and
    empty texts, and those of copyright lines alone, have a null digest and no notices; where all
    rights are reserved and nothing else stands, the digest is null too. Repeated rows each get a
    row. Two licenses of one digest count as the first by name.
    """
    known = _digests(known, "license").withColumn("digest", F.coalesce("digest", F.get("line_digests", F.lit(0))))
    known = known.where("digest is not null").groupBy("digest").agg(F.min("license").alias("license"))
    known = broadcast_if_small(checkpointed(known))
    scanned = checkpointed(_digests(id_and_text(docs), "doc_id").withColumn("all_lines", F.xxhash64("line_digests")))
    lines = scanned.select("all_lines", F.explode("line_digests").alias("digest")).join(known, "digest")
    notices = checkpointed(lines.groupBy("all_lines").agg(F.array_sort(F.collect_set("license")).alias("notices")))
    return scanned.join(known, "digest", "left").join(broadcast_if_small(notices), "all_lines", "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses and license notices of every document, to leave out what may not be trained on."""
    return license_scan(read_table(spark, data_dir, "documents"), known_licenses(spark))
