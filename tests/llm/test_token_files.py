import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dispatchlake.llm.elias_fano import EliasFano, encode
from dispatchlake.llm.token_files import read_document, read_documents, write_token_files
from tests.llm.texts import documents, odd_texts


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 2000])
@pytest.mark.parametrize("reach", [1, 50, 10**12])
def test_coded_numbers_come_back(count, reach):
    values = np.sort(np.random.default_rng(count).integers(-reach, reach, count))
    coded = EliasFano(encode(values))
    assert coded.decode().tolist() == values.tolist()
    assert [coded.select(i) for i in range(count)] == values.tolist()


def test_files_hold_the_ids_of_all_documents_in_order(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = [*odd_texts(), (-4, "  two  spaces \n and\t tabs "), (None, "no id"), (30, " it's <|endoftext|> 12")]
    folder = f"file://{tempfile.mkdtemp(prefix='token-files-')}/run"
    files = write_token_files(documents(spark, rows), folder, path).collect()
    found = sorted(read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    tokenizer, texts, start = Tokenizer.from_file(path), dict(rows), 0
    for row in found:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = min(files, key=lambda f: f.part)
    assert read_document(folder, first.file, 0).tolist() == [*tokenizer.encode("no id").ids, 0]


def test_no_documents(spark):
    folder = f"file://{tempfile.mkdtemp(prefix='token-files-')}/run"
    write_token_files(documents(spark, []), folder, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert read_documents(spark, folder).count() == 0
