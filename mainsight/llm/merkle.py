"""Document fingerprints as Merkle trees over paragraphs and sections, in built-in functions only.

A paragraph is a line. A section ends after a blank line, and also after about one paragraph in eight, chosen by its
hash; so text without blank lines has sections too, and an insertion moves no boundary elsewhere. A tree is

    struct<root, sections: array<struct<hash, first_paragraph, leaves: array<string>, phrases: array<array<long>>>>>

where a leaf is 128 bits of a paragraph's SHA-256 followed by its length. Equal roots mean equal texts. Below each
paragraph hang its phrases, whose ends also follow from the content, so that an edited paragraph keeps most of them.
A phrase is 56 bits of its hash followed by its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.llm.expressions import let
from mainsight.session import materialize_as_table

_LEAF_HASH_DIGITS = 32
_SECTION_BOUNDARY_DIGITS = ("0", "1")
# After 24 characters, a phrase ends at the next punctuation mark or word that ends in a to e; at the latest after 128.
_PHRASE_PATTERN = r"(?s).{24,126}?(?:\p{P}|[a-e] )|.{1,128}"
_LENGTH_BITS = 8


def merkle_tree(text: Column) -> Column:
    """The tree of a text, in time linear in its length. A null or empty text is one empty paragraph."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    sections = let(
        paragraphs,
        lambda lines: let(
            F.transform(lines, _hash_leaf),
            lambda leaves: _build_sections(lines, leaves),
        ),
    )
    return let(
        sections,
        lambda parts: F.struct(
            _hash_node("root", parts["hash"]).alias("root"), parts.alias("sections")
        ),
    )


def with_fingerprint(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add the tree of `text` to every row, repeated ones too. Nothing is shuffled."""
    return docs.withColumn(name, merkle_tree(F.col("text")))


def tree_similarity(one: Column, other: Column) -> Column:
    """From 0 to 1: the share of two trees' distinct phrases, by length, that both have. Their order is ignored."""

    def phrases(tree: Column) -> Column:
        return F.array_distinct(F.flatten(F.flatten(tree["sections"]["phrases"])))

    def weight(some: Column) -> Column:
        return F.aggregate(
            some,
            F.lit(0.0),
            lambda total, phrase: total + phrase.bitwiseAND(2**_LENGTH_BITS - 1),
        )

    def dice(both: Column) -> Column:
        return 2 * weight(F.array_intersect(both[0], both[1])) / weight(F.flatten(both))

    return F.when(one["root"] == other["root"], 1.0).otherwise(
        let(F.array(phrases(one), phrases(other)), dice)
    )


def locate_edits(
    old: DataFrame, new: DataFrame, name: str = "fingerprint"
) -> DataFrame:
    """Where two versions of a corpus differ, from their `doc_id` and trees alone.

    One row per section that only one version of a document has: `doc_id`, `version` (old or new), `section`,
    `first_paragraph`, `n_paragraphs`, and `paragraphs`, the numbers of those that no differing section of the other
    version holds. Only documents with different roots are opened. A document that one version lacks differs in all
    its sections; one whose sections merely changed places gives no row. Null ids are ignored.
    """

    def trees(version: DataFrame, alias: str) -> DataFrame:
        return version.filter(F.col("doc_id").isNotNull()).select(
            "doc_id", F.col(name).alias(alias)
        )

    pairs = trees(old, "old").join(trees(new, "new"), "doc_id", "full")
    edited = materialize_as_table(
        pairs.filter(~F.col("old.root").eqNullSafe(F.col("new.root")))
    )

    def sections(version: str) -> DataFrame:
        numbered = edited.select(
            "doc_id", F.posexplode(f"{version}.sections").alias("section", "node")
        )
        return numbered.select(
            "doc_id", F.lit(version).alias("version"), "section", "node.*"
        )

    def differing_leaves(version: str, other: str) -> DataFrame:
        own = sections(version).join(sections(other), ["doc_id", "hash"], "left_anti")
        sized = own.withColumn("n_paragraphs", F.size("leaves"))
        return sized.select(*place, F.posexplode("leaves").alias("position", "leaf"))

    def report(own: DataFrame, other: DataFrame) -> DataFrame:
        known = other.select("doc_id", "leaf", F.lit(True).alias("is_known")).distinct()
        number = F.when(
            F.col("is_known").isNull(), F.col("first_paragraph") + F.col("position")
        )
        matched = own.join(known, ["doc_id", "leaf"], "left")
        return matched.groupBy(*place).agg(
            F.sort_array(F.collect_set(number)).alias("paragraphs")
        )

    place = ("doc_id", "version", "section", "first_paragraph", "n_paragraphs")
    removed = differing_leaves("old", "new")
    added = differing_leaves("new", "old")
    return report(removed, added).unionByName(report(added, removed))


def _hash_leaf(paragraph: Column) -> Column:
    return F.concat(
        F.substring(F.sha2(paragraph, 256), 1, _LEAF_HASH_DIGITS),
        F.length(paragraph).cast("string"),
    )


def _extract_phrases(paragraph: Column) -> Column:
    """The line end belongs to the last phrase, so even an empty paragraph has one."""
    texts = F.regexp_extract_all(
        F.concat(paragraph, F.lit("\n")), F.lit(_PHRASE_PATTERN), 0
    )
    return F.transform(
        texts,
        lambda text: F.shiftleft(F.xxhash64(text), _LENGTH_BITS).bitwiseOR(
            F.length(text)
        ),
    )


def _hash_node(level: str, children: Column) -> Column:
    """The level is hashed along, so that no node can pass for one of another level."""
    return F.sha2(F.concat_ws(" ", F.lit(level), children), 256)


def _build_sections(lines: Column, leaves: Column) -> Column:
    def closes_section(count: Column) -> Column:
        is_blank = F.btrim(lines[count - 1], F.lit(" \t\r")) == ""
        return (
            (count == F.size(leaves))
            | is_blank
            | F.substring(leaves[count - 1], 1, 1).isin(*_SECTION_BOUNDARY_DIGITS)
        )

    def section(first: Column, end: Column) -> Column:
        # Inside a lambda, `slice` would copy all leaves for every section.
        own = F.transform(F.sequence(first, end - 1), lambda at: leaves[at])
        phrases = F.transform(
            F.sequence(first, end - 1), lambda at: _extract_phrases(lines[at])
        )
        fields = {
            "hash": _hash_node("section", own),
            "first_paragraph": first,
            "leaves": own,
            "phrases": phrases,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def between(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, at: section(F.coalesce(F.get(ends, at - 1), F.lit(0)), end),
        )

    return let(F.filter(F.sequence(F.lit(1), F.size(leaves)), closes_section), between)
