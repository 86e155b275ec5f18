import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm.words import split_words, text_slices, window_hashes

TEXTS = st.lists(st.text(alphabet="ab \n\té\x0b", max_size=12), max_size=8)


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_and_windows_equal_a_plain_split(texts):
    words = split_words(pa.array(texts, pa.large_string()))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    flat = [w for ws in plain for w in ws]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)] == flat
    assert list(words.rows) == [i for i, ws in enumerate(plain) for _ in ws]
    by_hash = dict(zip(words.hashes.tolist(), flat))
    assert [by_hash[h] for h in words.hashes.tolist()] == flat and len(by_hash) == len(set(flat))
    starts, hashes = window_hashes(words, 2)
    pairs = [(a, b) for ws in plain for a, b in zip(ws, ws[1:])]
    assert len(starts) == len(pairs)
    assert len(set(hashes.tolist())) == len(set(pairs))


def test_slices_keep_every_row_and_bound_their_size():
    texts = ["x" * 10, None, "y" * (3 << 20), "", "z"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts)], ["doc_id", "text"])
    slices = list(text_slices(iter([batch]), rows=2))
    assert [i for s in slices for i in s.column("doc_id").to_pylist()] == list(range(5))
    assert all(len(s) <= 2 for s in slices)
