"""BPE encoding and decoding using word and token lookup tables.

Merging is the expensive step of BPE, and most words in a corpus are repeats. Spark therefore
splits the texts, encodes each distinct word once, and joins the token ids back by position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from garimpo.llm.arrays import (
    as_binary,
    as_lists,
    list_offsets,
    raw_bytes,
    iter_array_slices,
)
from garimpo.llm.byte_level import (
    PACKED_ID_DTYPE,
    split_ids_by_word,
    concat_word_ids,
    encode_words,
    load_tokenizer,
    piece_bytes,
    piece_lengths,
    split_words,
)
from garimpo.llm.corpus import ROW_KEY, keyed_texts, sanitize_text
from garimpo.llm.word_table import WordTable, join_frequent
from garimpo.operators.lookup import broadcast_limit, salted_join
from garimpo.sources.workspace import materialize, stored_meanwhile

_ITEMS_PER_SLICE = 1 << 20


def word_ids(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `word` in the documents with its `count` and `packed_ids`."""
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, piece_lengths(tokenizer))
    )

    @arrow_udf("binary")
    def tokenize_words(words: pa.Array) -> pa.Array:
        return encode_words(*tokenizer_bc.value, words)

    words = documents.select(explode(split_words(sanitize_text())).alias("word"))
    return (
        words.groupBy("word").count().withColumn("packed_ids", tokenize_words("word"))
    )


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into `doc_id`, token `ids`, and the same ids as little-endian `packed_ids`.

    The ids match the tokenizer's output for the full text, with no truncation or added special
    tokens. Null or empty text yields no ids. Duplicate rows and rows with a null `doc_id` are
    encoded normally, and other columns are ignored.
    """
    with stored_meanwhile(
        word_ids(documents, tokenizer_path), "words"
    ) as encoded_words:
        word_table = WordTable.of(encoded_words, octet_length("packed_ids"))
        frequent_bc = word_table.broadcast("packed_ids")
        texts = _with_rare_ids(keyed_texts(documents), word_table, frequent_bc)
    lengths = piece_lengths(load_tokenizer(tokenizer_path))

    @arrow_udf("ids array<int>, packed_ids binary")
    def join_by_position(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for words, rare_ids in batches:
            for chunk in iter_array_slices(words, _ITEMS_PER_SLICE):
                yield _assemble_token_ids(
                    words[chunk], rare_ids[chunk], *frequent_bc.value, lengths
                )

    encoded = join_by_position(split_words(col("text")), "rare_ids").alias("encoded")
    return texts.select("doc_id", encoded).select("doc_id", "encoded.*")


def _with_rare_ids(
    texts: DataFrame, word_table: WordTable, frequent_bc: Broadcast
) -> DataFrame:
    """Add `rare_ids`, the packed token ids of each text's rare words, ordered by position."""
    if word_table.rare is None:
        return texts.withColumn("rare_ids", lit(None).cast("binary"))

    @arrow_udf("array<string>")
    def extract_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            for chunk in iter_array_slices(words, _ITEMS_PER_SLICE):
                yield join_frequent(words[chunk], frequent_bc.value[0])[1]

    words = posexplode_outer(extract_rare_words(split_words(col("text")))).alias(
        "position", "word"
    )
    ordered_ids = sort_array(collect_set(struct("position", "packed_ids")))
    joined = word_table.join_rare(texts.select(*ROW_KEY, words))
    concatenated_ids = array_join(
        ordered_ids["packed_ids"].cast("array<string>"), ""
    ).cast("binary")
    ids_per_text = joined.groupBy(ROW_KEY).agg(concatenated_ids.alias("rare_ids"))
    return texts.join(
        materialize(ids_per_text, "rare-ids").hint("merge"), ROW_KEY, "left"
    )


def _assemble_token_ids(
    words: pa.ListArray,
    rare_ids: pa.Array,
    frequent_words: pa.Array,
    frequent_ids: pa.Array,
    lengths: np.ndarray,
) -> pa.StructArray:
    """Hash-join the words to the frequent-word table and fill unmatched positions from `rare_ids`."""
    matches, rare_words = join_frequent(words, frequent_words)
    indices, (_, rare_offsets) = matches.fill_null(-1).to_numpy().copy(), raw_bytes(
        rare_words.flatten()
    )
    indices[indices < 0] = len(frequent_words) + np.arange(len(rare_offsets) - 1)
    rare_word_ids = split_ids_by_word(
        raw_bytes(rare_ids)[0].view(PACKED_ID_DTYPE), lengths, rare_offsets
    )
    packed_ids = pa.concat_arrays([frequent_ids, rare_word_ids]).take(indices)
    ids, offsets = concat_word_ids(packed_ids, list_offsets(words))
    columns = [as_lists(ids.view(np.int32), offsets), as_binary(ids, offsets)]
    return pa.StructArray.from_arrays(columns, ["ids", "packed_ids"])


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, adding or replacing the `text` column.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid
    UTF-8 is replaced with U+FFFD. All rows and other columns are preserved.

    If the id-to-piece table fits within the broadcast limit, it is broadcast and looked up per
    batch without exploding the ids. Otherwise a shuffle join is used.
    """
    spark = encoded.sparkSession
    pieces = pa.array(piece_bytes(load_tokenizer(tokenizer_path)), pa.binary())
    if pieces.nbytes > broadcast_limit(spark):
        piece_table = pa.table({"id": np.arange(len(pieces)), "piece": pieces})
        return _decode_by_shuffle(encoded, spark.createDataFrame(piece_table))
    pieces_bc = spark.sparkContext.broadcast(pieces)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in iter_array_slices(ids, _ITEMS_PER_SLICE):
                yield _decode_ids(ids[chunk], pieces_bc.value)

    return encoded.withColumn("text", decode_batches("ids"))


def _decode_ids(id_lists: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Look up each token id by index in `pieces` and concatenate each list into a string."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = raw_bytes(
        pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    )
    texts = as_binary(data, offsets[list_offsets(id_lists)]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _decode_by_shuffle(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    digest = md5(col("ids").cast("string"))
    id_lists = encoded.select(digest.alias("digest"), "ids").distinct()
    ids = id_lists.select(
        "digest", posexplode(col("ids").cast("array<long>")).alias("at", "id")
    )
    decoded_text = expr("listagg(piece) WITHIN GROUP (ORDER BY at)").cast("string")
    texts = (
        salted_join(ids, pieces, ["id"], "inner")
        .groupBy("digest")
        .agg(decoded_text.alias("text"))
    )
    rows = encoded.select(digest.alias("digest"), struct("*").alias("row"))
    row_with_text = col("row").withField("text", sanitize_text()).alias("row")
    return rows.join(texts, "digest", "left").select(row_with_text).select("row.*")
