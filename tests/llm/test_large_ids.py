"""Ids beyond 2^53 come back unchanged beside missing ones. All rows are made up."""

import pytest

from fxflow.llm import archives, conversations, licences, packing, repeats
from fxflow.llm.tokens import default_vocabulary

BIG = 1 << 60
IDS = [BIG + 1, None, BIG - 1, BIG + 3]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, f"text {n} under the mit license " * 9) for n, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)


@pytest.mark.parametrize("operator", [
    lambda d: packing.pack_documents(d, default_vocabulary()), licences.scan_licences, repeats.removal_digests])
def test_documents(docs, operator):
    assert {r.doc_id for r in operator(docs).collect()} == set(IDS)


def test_conversations(spark):
    turns = spark.createDataFrame([(i, 0, "user", "hi") for i in IDS], "conv_id long, turn long, role string, text string")
    packs = conversations.prefix_tree_packs(turns, default_vocabulary())
    assert {r.conv_id for r in conversations.conversation_digests(packs, default_vocabulary()).collect()} == set(IDS)


def test_pages_and_what_they_refer_to(spark):
    pages = spark.createDataFrame([(i, None, "x" * 2000) for i in IDS], "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.refers_to for r in archives.read_packages(archives.write_packages(pages)).collect()}
    assert got.pop(BIG + 3) is None and got.pop(BIG + 1) == BIG + 3 and got.pop(BIG - 1) == BIG + 3
    assert list(got) == [None]
