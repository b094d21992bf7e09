"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Deduplicate texts with identical shingle sets.
2. Find candidate sets using PartEnum signatures over the whole corpus. Materialize only the
   candidates, then keep those with enough shingles that also occur in other candidates.
3. Bucket the sets by signature and compare each with its bucket's pivot, the most representative
   member. This connects a group of near duplicates in linear time.
4. In buckets that still span several components, compare cross-component pairs in bounded tiles.
   Distance lower bounds prune most pairs before the exact check, with no false negatives.

The only approximation is hashing: shingles are compared by 64-bit hashes and sets by 128-bit ones.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fleetmart.llm.batches import sanitize_utf8, with_text_columns
from fleetmart.llm.frames import (
    nest_columns,
    releasing_shuffles,
    unnest_columns,
    deterministic_uniform,
)
from fleetmart.llm.partenum import PartEnum
from fleetmart.llm.sharing import count_shared_hashes
from fleetmart.llm.shingling import SKETCH_WORDS, Shingler, held_shingles
from fleetmart.operators.graphs import connected_components
from fleetmart.operators.joins import lookup_join, skew_join
from fleetmart.sources.scratch import stage

TILE_SETS = 1024

_DIGEST_COLUMNS = ["fingerprint", "checksum"]


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the lowest id in its cluster).

    Clusters are connected components of matching texts. Two texts match if the Jaccard similarity
    of their shingles is at least ``threshold``. ASCII letters are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle; a null or blank text has none and never matches.
    Duplicate rows are treated as exact copies and are all returned. Rows with a null id match
    normally and sort last. Other columns are ignored.
    """
    members = _Join.of(threshold, shingle_words).classify(docs, id_column, text)
    component_id = coalesce("head", "key")["id"].alias("component_id")
    return members.select(col("key.id").alias(id_column), "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the lowest id, from each ``similarity_classes`` cluster.

    All columns are preserved. Null and blank texts never count as duplicates and are all kept.
    """
    members = _Join.of(threshold, shingle_words).classify(docs, id_column, text)
    duplicate_keys = stage(
        members.filter(isnotnull("head"))
        .groupBy("key", (col("key") == col("head")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    nested_df = nest_columns(docs, key=_row_key(docs, id_column, text))
    deduped_df = lookup_join(
        nested_df, duplicate_keys.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return unnest_columns(
        lookup_join(nested_df, duplicate_keys, "key", "left_anti").unionByName(
            deduped_df
        )
    )


def _row_key(docs: DataFrame, id_column: str, text: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish duplicate ids."""
    doc_id = docs[id_column]
    text_hash = xxhash64(docs[text].cast("string"))
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("content")
    )


@dataclass(frozen=True)
class _Join:
    shingler: Shingler

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> "_Join":
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        return cls(
            Shingler(shingle_words, PartEnum(Fraction(threshold).limit_denominator()))
        )

    def classify(self, docs: DataFrame, id_column: str, text: str) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and cluster representative, ``head``.

        ``head`` is the lowest key in the cluster, or null for singletons.
        """
        key = _row_key(docs, id_column, text)
        texts = docs.select(key.alias("key"), sanitize_utf8(docs[text]).alias("text"))
        with releasing_shuffles(docs.sparkSession):
            members = stage(self._members(texts))
            unique_sets = stage(
                members.filter("n_shingles > 0")
                .groupBy(*_DIGEST_COLUMNS)
                .agg(F.min("key").alias("key"), count("*").alias("copies"))
            )
            sets = stage(
                self._sets(texts, stage(self._suspects(texts, members, unique_sets)))
            )
            matched_df = lookup_join(
                sets.select("node", "key", *_DIGEST_COLUMNS),
                self._components(sets),
                "node",
            )
            representatives = stage(
                matched_df.groupBy("component").agg(F.min("key").alias("head"))
            )
            labels = stage(
                lookup_join(matched_df, representatives, "component")
                .select(*_DIGEST_COLUMNS, "head")
                .union(unique_sets.filter("copies > 1").select(*_DIGEST_COLUMNS, "key"))
                .groupBy(*_DIGEST_COLUMNS)
                .agg(F.min("head").alias("head"))
            )
        return lookup_join(members, labels, _DIGEST_COLUMNS, "left")

    def _members(self, texts: DataFrame) -> DataFrame:
        output_ddl = "n_shingles long, fingerprint long, checksum long"
        return with_text_columns(
            texts, "text", self.shingler.identities, output_ddl
        ).drop("text")

    def _suspects(
        self, texts: DataFrame, members: DataFrame, unique_sets: DataFrame
    ) -> DataFrame:
        """Return the candidates: distinct sets that share a signature with another set."""
        signatures_per_row = col("n_shingles") * self.shingler.scheme.per_feature() + 1
        expected_hashes = members.agg(F.sum(signatures_per_row)).first()[0] or 0
        counts = count_shared_hashes(
            texts.select("text"), self.shingler.held_signatures, expected_hashes
        )
        candidates = unique_sets.join(
            counts, unique_sets["fingerprint"] == counts["owner"], "left_semi"
        )
        return candidates.drop("copies")

    def _sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute each candidate's shingles, signatures and sketch, and assign a ``node`` id."""
        candidate_texts = lookup_join(texts, candidates, "key").dropDuplicates(
            _DIGEST_COLUMNS
        )
        output_ddl = "size long, shingles array<long>, signatures array<long>, sketch array<long>"
        sets = with_text_columns(
            candidate_texts, "text", self.shingler.contents, output_ddl
        ).drop("text")
        return sets.withColumn("node", monotonically_increasing_id())

    def _components(self, sets: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for every set with at least one match."""
        overlap_bounds = stage(self._reach(sets))
        postings = stage(self._postings(sets, overlap_bounds))
        pivot_pairs = postings.selectExpr("node AS source", "pivot AS target")
        edges = self._verified(pivot_pairs, sets)
        components = stage(connected_components(edges).drop("size"))
        cross_edges = self._verified(
            self._across_classes(postings, components, sets), sets
        )
        if cross_edges.isEmpty():
            return components
        return stage(connected_components(cross_edges.union(components)).drop("size"))

    def _reach(self, sets: DataFrame) -> DataFrame:
        """Count each node's shingles ``shared`` with any other node, an upper bound on overlap."""
        expected_hashes = sets.agg(F.sum("size")).first()[0] or 0
        counts = count_shared_hashes(
            sets.select("node", "shingles"), held_shingles, expected_hashes
        )
        return counts.withColumnRenamed("owner", "node")

    def _postings(self, sets: DataFrame, overlap_bounds: DataFrame) -> DataFrame:
        """Return the members that could match within each bucket, with the bucket's ``pivot``."""
        size, shared = col("size"), col("shared")
        postings = (
            lookup_join(
                sets.select("node", "size", "signatures"), overlap_bounds, "node"
            )
            .filter(self._is_enough(shared, size + shared))
            .select("node", "size", "shared", explode("signatures").alias("signature"))
        )
        buckets = postings.groupBy("signature").agg(
            count("*").alias("members"),
            F.min("size").alias("smallest"),
            min_by("node", size - shared + deterministic_uniform("node")).alias(
                "pivot"
            ),
        )
        return (
            skew_join(postings, stage(buckets.filter("members > 1")), "signature")
            .filter(self._is_enough(shared, size + col("smallest")))
            .drop("smallest")
        )

    def _across_classes(
        self, postings: DataFrame, components: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Return the cross-component pairs in each bucket that the overlap bounds cannot prune.

        Every such pair has a member outside the bucket's largest component, so only those members
        are needed on the left side of the join.
        """
        eligible_df = postings.filter("members > 2").drop("members", "pivot")
        labeled_df = lookup_join(eligible_df, components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        mixed_buckets = stage(
            labeled_df.groupBy("signature", "component")
            .count()
            .groupBy("signature")
            .agg(
                max_by("component", "count").alias("largest"),
                ceil(F.sum("count") / TILE_SETS).alias("columns"),
                ceil((F.sum("count") - F.max("count")) / TILE_SETS).alias("rows"),
            )
            .filter("rows > 0")
        )
        sketches = sets.select("node", "sketch")
        entries = lookup_join(
            lookup_join(labeled_df, mixed_buckets, "signature"), sketches, "node"
        )

        def assign_tiles(
            df: DataFrame, hash_axis: str, explode_axis: str, alias: str
        ) -> DataFrame:
            return df.select(
                "signature",
                pmod(xxhash64("node"), col(hash_axis)).alias(hash_axis),
                explode(sequence(lit(0), col(explode_axis) - 1)).alias(explode_axis),
                struct("node", "component", "size", "shared", "sketch").alias(alias),
            )

        a, b = col("a"), col("b")
        total_size = a["size"] + b["size"]
        hamming_distance = sum(
            bit_count(a["sketch"][word].bitwiseXOR(b["sketch"][word]))
            for word in range(SKETCH_WORDS)
        )
        return (
            assign_tiles(entries.filter("component != largest"), "rows", "columns", "a")
            .join(
                assign_tiles(entries, "columns", "rows", "b"),
                ["signature", "rows", "columns"],
            )
            .filter(a["component"] != b["component"])
            .filter(self._is_enough(least(a["shared"], b["shared"]), total_size))
            .filter(self._is_enough((total_size - hamming_distance) / 2, total_size))
            .select(a["node"].alias("source"), b["node"].alias("target"))
        )

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        pairs = stage(
            candidates.filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        shingles = sets.select("node", "shingles")
        joined_df = skew_join(pairs, shingles.toDF("source", "a"), "source")
        joined_df = skew_join(
            joined_df, shingles.toDF("target", "b"), "target", keys_like=pairs
        )
        edges = joined_df.filter(
            self._is_enough(
                F.size(array_intersect("a", "b")), F.size("a") + F.size("b")
            )
        )
        return stage(edges.select("source", "target"))

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold given two sets' overlap and summed size, without rounding."""
        threshold = self.shingler.scheme.threshold
        numerator, denominator = (
            lit(n).cast("long") for n in threshold.as_integer_ratio()
        )
        return overlap * (numerator + denominator) >= total_size * numerator
