"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on all that the stage before kept, and
returns documents again, except for the last, which returns the packed pieces.  The first
stage gives every row a ``corpus_row`` by which the later ones know it, since a doc_id may
be null or stand on several rows.
"""

from pyspark.sql import functions as F

from marquee.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from marquee.llm.tables import read_table, saved, sized_join


def _numbered(docs):
    """``docs`` with a unique ``corpus_row`` that grows with doc_id, saved so that it stays the same."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.monotonically_increasing_id()
    placed = docs.withColumn("corpus_row", number).repartitionByRange(parts, "doc_id", "corpus_row")
    return saved(placed.sortWithinPartitions("doc_id", "corpus_row").withColumn("corpus_row", number), "numbered")


def _by_row(docs):
    """``docs`` as the library's jobs take them, with ``corpus_row`` for doc_id."""
    return docs.withColumn("doc_id", F.col("corpus_row"))


def drop_toxic(spark, docs, sf_dir):
    """Documents that the toxicity model rejects go."""
    docs = _numbered(docs)
    model = toxicity.learned_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("_toxicity", toxicity.toxicity(spark, model)).filter("_toxicity < 0.5").select(docs.columns)


def _without(docs, answered):
    """``docs`` without those that a deduplication does not keep."""
    dropped = saved(answered.filter("not kept").select(F.col("doc_id").alias("corpus_row")), "dropped")
    return sized_join(docs, dropped, "corpus_row", "left_anti").select(docs.columns)


def drop_exact_copies(spark, docs, sf_dir):
    """One document of each distinct text stays."""
    return _without(docs, exact_dedup.deduplicated(_by_row(docs)))


def drop_near_copies(spark, docs, sf_dir):
    """One document of each group of similar ones stays."""
    return _without(docs, near_duplicates.near_duplicates(_by_row(docs)))


def mix_sources(spark, docs, sf_dir):
    """All documents, with their mix_slot and mix_place in the order that gives each source its target weight.

    Columns of these names that the documents already have are replaced.
    """
    docs = docs.drop("mix_slot", "mix_place")
    order = saved(mixing.mixed_order(_by_row(docs)).select("doc_id", "slot", "place"), "order")
    placed = sized_join(docs, order.toDF("corpus_row", "mix_slot", "mix_place"), "corpus_row")
    parts = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (
        placed.repartitionByRange(int(parts), "mix_slot", "mix_place")
        .sortWithinPartitions("mix_slot", "mix_place")
        .select(*docs.columns, "mix_slot", "mix_place")
    )


def pack_sequences(spark, docs, sf_dir):
    """The token ids of each piece of each document and its place in the training sequences.

    Best fit runs over the pieces of all documents, and the sequences are numbered so that their
    sources follow the mixed order; ``packing.packed_sequences`` joins their ids.
    """
    carried = ("corpus_row", "source", "mix_slot", "mix_place")
    pieces = saved(packing.token_pieces(docs, packing.vocabulary_file(), carried=carried), "token_pieces")
    packed = packing.placed_in_order(_by_row(pieces.drop("ids")))
    places = saved(packed.select("corpus_row", "piece", "sequence_id", "offset"), "places")
    return sized_join(pieces.drop(*carried[1:]), places, ["corpus_row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids", "corpus_row", "sequence_id", "offset"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark, sf_dir):
    """All stages over the documents of ``sf_dir``, each written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
