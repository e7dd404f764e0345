import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text


@pytest.fixture(scope="session")
def corpus_dir(data_dir, tmp_path_factory):
    """Return a directory containing the sample documents and pages plus synthetic edge cases."""
    folder = tmp_path_factory.mktemp("corpus")
    base_text = generate_text(200, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        base_text,
        base_text.replace(" ", "\n "),
        *(apply_random_edits(base_text, n, n) for n in range(12)),
    ]
    labels = [("en", "src0"), (None, None), ("xx", "Über"), ("en", "")]
    extra_docs = [
        {
            "doc_id": 10**12 - i,
            "text": text,
            "lang": labels[i % 4][0],
            "source": labels[i % 4][1],
        }
        for i, text in enumerate(texts)
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    htmls = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:7], "\r\n\r\nWARC/1.1\r\n\r\n"]
    extra_pages = [
        {"page_id": -i, "url": urls[i % 4], "html": html}
        for i, html in enumerate(htmls, 1)
    ]
    for name, rows in (("documents", extra_docs), ("pages", extra_pages)):
        sample = pq.read_table(f"{data_dir}/{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, folder / f"{name}.parquet", row_group_size=50)
    return str(folder)
