import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metercast.llm import token_ids
from metercast.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_examples,
    explode_segments,
)
from metercast.llm.queries import TOKENIZER_FILE, packed_documents
from metercast.llm.token_ids import Encoder
from tests.comparison import frame, values
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0 　",
    *"aé1.,'€",
    "The",
    "'s",
    "<|endoftext|>",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(
        Path(tokenizer_path(request.param)).read_text()
    ), Tokenizer.from_file(tokenizer_path(request.param))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (actual.ids.tolist(), actual.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 3000)
    encoder, tokenizer = encoders
    for text in (generate_text(300, seed) for seed in range(5)):
        assert (
            encoder(pa.array([text])).ids.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packs_each_token_exactly_once_with_low_padding(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for segment in packed_documents(spark, corpus_dir).collect():
        by_document[segment.doc_id].append(
            (segment.start, segment.length, segment.ids_crc32, segment.doc_tokens)
        )
        by_sequence[segment.sequence_id].append((segment.offset, segment.length))
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected = [
            (start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
            for start, chunk in chunks.items()
        ]
        assert sorted(by_document.pop(row["doc_id"])) == expected
    sequence_lengths = []
    for offsets, lengths in (
        zip(*sorted(segments), strict=True) for segments in by_sequence.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        sequence_lengths.append(sum(lengths))
    assert (
        not by_document
        and max(sequence_lengths) == 2048
        and np.mean(sequence_lengths) > 0.97 * 2048
    )


def test_segments_with_complementary_demands_share_a_bin():
    demands = np.array([(6, 1, 1), (6, 1, 1), (4, 1, 4), (4, 1, 4), (4, 1, 1)])
    assert list(pack_bins_by_dot_product(demands, np.array([10, 3, 5]))) == [
        [2, 0],
        [3, 1],
        [4],
    ]


def test_packing_respects_sequence_limits_and_excludes_prompts_from_loss(spark):
    rows = [
        (i, generate_text(i % 17, i), generate_text(i % 29, -i)) for i in range(150)
    ]
    rows += [(None, None, None)] * 20
    examples_df = with_conflicting_columns(
        frame(spark, "doc_id long, text string, question string", rows)
    )
    sequences_df = pack_examples(
        examples_df,
        tokenizer_path(),
        SequenceLimits(64, 4, 24),
        prompt="question",
        pool_size=50,
    )
    segments_df = spark.createDataFrame(explode_segments(sequences_df).toArrow())
    totals_df = segments_df.groupBy("sequence_id").agg(
        {"length": "sum", "*": "count", "loss_tokens": "sum"}
    )
    assert tuple(
        totals_df.groupBy().max("sum(length)", "count(1)", "sum(loss_tokens)").first()
    ) == (64, 4, 24)

    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = [
        (row[0], len(tokenizer.encode(row[1])) + 1, len(tokenizer.encode(row[2])))
        for row in rows[:150]
    ]
    expected = [
        (None, 20, 20),
        *(
            (doc_id, n_loss + n_prompt, n_loss)
            for doc_id, n_loss, n_prompt in token_counts
        ),
    ]
    assert (
        values(segments_df.groupBy("doc_id").sum("length", "loss_tokens")) == expected
    )


def test_empty_input_yields_no_sequences_and_limits_must_be_positive(spark):
    assert pack_examples(documents(spark, []), tokenizer_path()).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)
