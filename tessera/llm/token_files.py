"""A corpus as flat files of token ids that training jobs map into memory.

Documents are dealt to tasks by ranges of ``doc_id``; each task streams one
shard of three flat little-endian files:

* ``<shard>.ids``      unsigned token ids, 16 bits wide if the vocabulary fits, else 32
* ``<shard>.offsets``  64-bit position of each document's first id in the shard, and the end
* ``<shard>.docs``     64-bit document ids

``index.json`` lists the shards in order with the number of ids before each:
the prefix sums of the shards' sizes.  A document's global position is its
shard's start plus its offset, so no task needs to know another's size while
it writes.  A retried task writes under a new name, and the index names the
files of the attempts that succeeded.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import chunks
from tessera.llm.tables import read_table
from tessera.session import scratch_path

END_ID = 1
NO_DOC_ID = np.iinfo(np.int64).min
_CACHED_CHARS = 16_000_000
_CHUNK_BYTES = 16 << 20


def _gathered(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``table`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return table[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins across white space.

    Such a text's ids are its words' ids in a row, so every distinct word is
    encoded once and then looked up.  Splitting, counting and lower-casing words is
    columnar work.  Most words are letters, punctuation or both: letters are one
    piece for the tokenizer's model, in whatever case, and the punctuation after
    them another, so few different pieces remain.  Other words are encoded whole.
    The table of known pieces is emptied when it grows too large.
    """

    # Letters, then ASCII punctuation but for apostrophes, which split by what follows.
    plain = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's cores belong to Spark
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # The model reads bytes written as characters; ASCII stands for itself.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self.written = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in letters})
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {"": 0}
        self.ids, self.sizes, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.chars = 0

    def places(self, pieces: list[str], whole: bool = False) -> np.ndarray:
        """The rows of ``pieces`` in the table; unknown ones are encoded first."""
        new = [p for p in pieces if p not in self.rows]
        if new:
            if whole:
                found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            else:
                cut = self.tokenizer.model.tokenize
                found = [[t.id for t in cut(p if p.isascii() else p.translate(self.written))] for p in new]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.sizes = np.concatenate((self.sizes, np.fromiter(map(len, found), np.int64, len(found))))
            self.starts = np.cumsum(self.sizes) - self.sizes
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32)))
            self.chars += sum(map(len, new))
        return np.fromiter(map(self.rows.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.chars > _CACHED_CHARS:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        letters, marks = pc.extract_regex(words.dictionary, pattern=self.plain).flatten()
        other = letters.is_null().to_numpy(zero_copy_only=False)
        # Every distinct word is two pieces, of which either may be empty.
        pieces = np.zeros((len(other), 2), dtype=np.int64)
        for i, column in enumerate((pc.utf8_lower(letters), marks)):
            coded = column.drop_null().dictionary_encode()
            pieces[~other, i] = self.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        pieces[other, 0] = self.places(words.dictionary.filter(pa.array(other)).to_pylist(), whole=True)
        ids = _gathered(self.ids, self.starts[pieces.ravel()], self.sizes[pieces.ravel()])
        sizes = self.sizes[pieces].sum(axis=1)
        rows = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[rows])))
        last = np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy())))
        return _gathered(ids, (np.cumsum(sizes) - sizes)[rows], sizes[rows]), np.diff(ends[last])


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts, each closed by ``end_id``, in ascending doc_id order.

    ``folder`` is new and reachable by every executor.  ``tokenizer_json`` is
    the text of a tokenizer file.  A null text counts as empty; rows without a
    doc_id come first; equal doc_ids are ordered by text.  Only ``doc_id`` and
    ``text`` are read.
    """
    from tokenizers import Tokenizer
    width = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_json)
        store, root = FileSystem.from_uri(folder)
        name, first, n_docs, n_ids = uuid.uuid4().hex, None, 0, 0
        files = {}
        for batch in batches:
            if not files:
                files = {k: store.open_output_stream(f"{root}/{name}.{k}")
                         for k in ("ids", "offsets", "docs")}
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for part in chunks(texts, _CHUNK_BYTES):
                ids, sizes = encoder.encode(texts[part])
                ends = np.cumsum(sizes)
                files["ids"].write(np.insert(ids, ends, end_id).astype(width).tobytes())
                files["offsets"].write((n_ids + ends - sizes + np.arange(len(sizes))).astype("<i8").tobytes())
                n_ids += int(ends[-1]) + len(sizes)
            files["docs"].write(batch["id"].to_numpy(np.int64).tobytes())
            n_docs += len(batch)
            first = batch["part"].iloc[0]
        if files:
            files["offsets"].write(np.int64(n_ids).tobytes())
            for f in files.values():
                f.close()
            yield pd.DataFrame({"part": [first], "shard": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = docs.select(F.coalesce("doc_id", F.lit(int(NO_DOC_ID))).alias("id"), "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (rows.repartitionByRange(n, "id", F.xxhash64("text")).sortWithinPartitions("id", "text")
              .withColumn("part", F.spark_partition_id())
              .mapInPandas(write_shard, "part int, shard string, n_docs long, n_ids long"))
    index, start = [], 0
    for s in sorted(shards.collect()):  # one row per task
        index.append({"shard": s["shard"], "start": start, "n_docs": s["n_docs"], "n_ids": s["n_ids"]})
        start += s["n_ids"]
    with store.open_output_stream(f"{root}/index.json") as f:
        f.write(json.dumps({"type": width, "shards": index}).encode())


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped if local, else read."""
    store, root = FileSystem.from_uri(folder)
    if store.type_name == "local":
        return np.memmap(f"{root}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{root}/{name}") as f:
        return np.frombuffer(f.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files in ``folder``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as 32-bit integers; ``with_ids`` adds them as ``ids``.
    """
    store, root = FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/index.json") as f:
        index = json.loads(f.read())
    width = index["type"]

    def read_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = _mapped(folder, f"{s.shard}.ids", width)
                offsets = _mapped(folder, f"{s.shard}.offsets", "<i8")
                names = _mapped(folder, f"{s.shard}.docs", "<i8")
                for begin in range(0, len(names), 5000):
                    cut = offsets[begin:begin + 5001]
                    texts = [ids[a:b].astype("<u4") for a, b in zip(cut[:-1], cut[1:])]
                    own = pd.array(names[begin:begin + 5000], dtype="Int64")
                    own[own == NO_DOC_ID] = pd.NA
                    rows = pd.DataFrame({"doc_id": own, "start": s.start + cut[:-1],
                                         "n_tokens": np.diff(cut),
                                         "ids_crc32": [zlib.crc32(t.tobytes()) for t in texts]})
                    yield rows.assign(ids=texts) if with_ids else rows

    shards = spark.createDataFrame([(s["shard"], s["start"]) for s in index["shards"]],
                                   "shard string, start long")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return shards.repartition(max(1, len(index["shards"])), "shard").mapInPandas(read_shards, schema)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "tokens")
    with open(tokenizer, encoding="utf-8") as f:
        write_token_files(docs, folder, f.read())
    return read_token_files(spark, folder)
