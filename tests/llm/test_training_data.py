"""The training-data operators against brute-force versions and exact round trips, on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest


from feedframe.llm import byte_bpe, components, fingerprints, html_text, huffman, packing, secret_spans, simhash, sliced_search, suffix_dedup, token_files, toxicity
from feedframe.llm.tokenizing import id_encoder, tokenizer_file

R = random.Random(3)
ODD_TEXTS = ["", None, " ", "  a  b ", "it's\n\nso \t", "a\nB c", "é ñ x", "word " * 3000, "same text here", "same text here", "<|endoftext|> x!"]


def words(n: int, letters: str = "abcdé") -> str:
    return " ".join("".join(R.choice(letters) for _ in range(R.randrange(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x", -1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)


@pytest.fixture(scope="module")
def byte_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(spark, odd_docs):
    rows = packing.packed_documents(spark, odd_docs, capacity=64).toPandas()
    assert set(rows.doc_id) == set(range(len(ODD_TEXTS)))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 64
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 64 + 1


def test_best_fit_plan_is_best_fit_decreasing():
    counts = {k: R.randrange(1, 6) for k in R.sample(range(1, 51), 20)}
    open_bins: list[int] = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        fits = [i for i, free in enumerate(open_bins) if free >= length]
        i = min(fits, key=lambda i: open_bins[i]) if fits else len(open_bins)
        open_bins[i:i + 1] = [(open_bins[i] if fits else 50) - length]
    plan = packing.best_fit_plan(counts, 50)
    assert plan[:, 2].sum() == sum(counts.values())
    assert abs(int((plan[:, 3] + plan[:, 2]).max()) - len(open_bins)) <= 1


def test_token_files_give_back_all_ids_in_order(spark, odd_docs, byte_tokenizer, tmp_path):
    token_files.write_token_files(spark, odd_docs, str(tmp_path / "ids"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        expected = [*byte_tokenizer(ODD_TEXTS[row.doc_id]), 2]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


@pytest.mark.parametrize(("name", "keep_spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_long_word_lists_give_the_ids_of_the_tokenizer(name, keep_spaces):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for text in ("\n".join(words(5000).split()), "a\n\nb\nc,\nd7\n \ne\n" * 1000):
        ids = id_encoder(tokenizer_file(name), keep_spaces).encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_huffman_codes_are_complete_and_short():
    counts = np.array([0, 5, 1, 1, 1, 900, 30, 2])
    lengths = huffman.code_lengths(counts, 4)
    assert lengths.max() == 4 and lengths[0] == 0 and sum(2.0 ** -lengths[lengths > 0].astype(float)) == 1


def test_byte_bpe_matches_the_tokenizer_and_decodes(spark, odd_docs, byte_tokenizer):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    apart = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, ranks), ranks)
    assert sorted(byte_bpe.coded_and_decoded(odd_docs, ranks).collect()) == sorted(apart.collect())
    for row in apart.collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == byte_tokenizer(text)
        assert bytes(row.decoded).decode() == text


@pytest.mark.parametrize("shard_bytes", [2 << 20, 2000])
def test_repeated_bytes_go(spark, shard_bytes):
    passages = [words(n) for n in (20, 40, 90)]
    texts = ["", None, "ab" * 200, "x" * 99, "z" * 5000, "once a line\n" * 9 + words(60)] + [f"{words(9)}{R.choice(passages)[R.randrange(30):]}{words(9)}" for _ in range(30)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 100] for d in data for i in range(len(d) - 99))
    found = suffix_dedup.remove_repeats(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 100, shard_bytes)
    for row in found.collect():
        d = data[row.doc_id]
        gone = {j for i in range(len(d) - 99) if seen[d[i : i + 100]] > 1 for j in range(i, i + 100)}
        assert bytes(row._kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert row._removed == len(gone)


def test_repeats_go_whatever_other_columns_are_called(spark):
    rows = [(i, "q" * n, "kept", 7, n) for i, n in enumerate((1_000_000, 250, 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, `a.b` int, n_chars int")
    assert sorted(map(tuple, suffix_dedup.without_repeats(spark, docs).collect())) == [(0, "", "kept", 7, 0), (1, "", "kept", 7, 0), (2, "q" * 10, "kept", 7, 10)]


@pytest.mark.parametrize("tree_size", [4096, 3])
def test_near_fingerprints_link(spark, tree_size):
    base = [R.getrandbits(64) for _ in range(12)]
    values = {b ^ (1 << R.randrange(64)) ^ (1 << R.randrange(64)) for b in base for _ in range(6)} | {0, 2**64 - 1}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 3, tree_size)
    roots = {r.node % 2**64: r.root for r in components.component_roots(spark, links).collect()}
    signed_root = lambda v: roots.get(v, v - 2**64 if v >= 2**63 else v)
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                assert signed_root(a) == signed_root(b)


def test_empty_documents_form_one_group(spark, odd_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(spark, odd_docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[9] == groups[8] == 8


def test_fingerprints_estimate_common_shingles():
    text = words(900).split()
    other = text[:600] + words(300).split()
    shingles = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (text, other)]
    exact = len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])
    one, two = (fingerprints.fingerprint(" ".join(t)) for t in (text, other))
    assert abs(fingerprints.likeness(one, two) - exact) < 0.12
    assert fingerprints.likeness(one, one) == 1 and fingerprints.fingerprint(" ") == b""


def test_edited_texts_take_from_the_next_document(spark, odd_docs):
    for row in fingerprints.edited_fingerprints(spark, odd_docs).collect():
        text, after = (ODD_TEXTS[i % len(ODD_TEXTS)] or "" for i in (row.doc_id, row.doc_id - 1))
        assert row.edited == text[: len(text) - len(text) // 3] + after[: len(text) // 3]


def test_top_k_is_exact_with_ties(spark):
    vectors = [(i, [R.randrange(-4, 5) for _ in range(5)]) for i in range(150)]
    table = spark.createDataFrame(vectors, "id long, v array<int>")
    rows = sliced_search.exact_top_k(spark, table, table.where("id % 10 = 0"), 7, block=40).collect()
    for query, v in vectors[::10]:
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in vectors if i != query)
        assert sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<html><title>t</title><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1>"
        "<p>First <b>part</b>\n of it.<script>x('</p>')</script></p><aside>Related</aside><p>End.</p><div class='comments'><p>Nice read!</p></div></article>"
        "<footer>&copy; us</footer></html>"
    )
    assert html_text.main_text(page, html_text.learn_weights([page])) == "A & B\nFirst part of it.\nEnd."
    assert html_text.main_text("", {}) == ""


ARTICLE = f"<h1>Title</h1><p>{'some words of the text ' * 20}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='page with-sidebar'><nav>Home</nav><article>{ARTICLE}</article><div class='sidebar'>More</div></div>",
        f"<div class='sidebar-right'><main>{ARTICLE}</main></div><aside><article>Teaser</article></aside>",
        f"<main><div class='content sidebar-right'><article>{ARTICLE}</article></div></main>",
        f"<main><div class='content no-sidebar'>{ARTICLE}</div><div class='comments'>{'<p>Nice read!</p>' * 99}</div></main>",
        f"<form id='page'><nav>Home</nav><div class='text'>{ARTICLE}</div><footer>us</footer></form>",
        f"<div class='text'>{ARTICLE}</div><div class='comments'>{'<p>Nice read!</p>' * 999}</div>",
    ],
)
def test_parts_around_the_article_do_not_hide_it(page):
    known = f"<nav>Home</nav><form>Search</form><article>{ARTICLE}</article><div class='sidebar'>More</div><div class='comments'>Nice</div>"
    text = "\n".join(("Title", ("some words of the text " * 20).strip()))
    assert html_text.main_text(page, html_text.learn_weights([known] * 50)) == text


@pytest.mark.parametrize("begin, end", [("<div class='post'>", "</div>"), ("", ""), ("<div id='page'><nav>Home</nav><div class='post'>", "</div><footer>us</footer></div>")])
def test_long_inserts_do_not_end_the_text_around_them(begin, end):
    insert = f"<div class='newsletter'><p>{'Get our letter ' * 60}</p></div>"
    page = f"{begin}<h1>Title</h1><p>A short opening.</p>{insert}<ul><li>One point</li></ul>{insert}<p>{'The rest of it ' * 30}</p>{insert}<p>The end.</p>{end}"
    text = "\n".join(("Title", "A short opening.", "One point", ("The rest of it " * 30).strip(), "The end."))
    assert html_text.main_text(page, {}) == text


def test_an_advert_between_two_parts_of_a_page_parts_them():
    page = f"<div id='page'><div><p>Skip</p><p>to text</p></div><div class='ad'>{'Buy now ' * 9}</div><div>{ARTICLE}</div></div>"
    assert html_text.main_text(page, {}).startswith("Title\nsome words")


def test_field_finds_a_secret_without_a_pattern(spark):
    # Credentials made up for this test.
    rows = [(i, f"{words(30)} token = \"{R.getrandbits(160):040x}\" {words(30)}" if i % 2 else words(60)) for i in range(120)]
    field = secret_spans.train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    text = f'{words(20)} auth = "{R.getrandbits(160):040X}" {words(20)}'  # upper case: no pattern matches it
    assert not secret_spans.pattern_spans(text)
    assert any(re.fullmatch("[0-9A-F]{40}", text[a:b]) for a, b in secret_spans.SecretTagger(field).spans(text))
    docs = spark.createDataFrame([(1, rows[1][1]), (2, None), (3, "plain words")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_spans.without_secrets(docs, field).collect()}
    assert "[secret]" in masked[1] and masked[2] is None and masked[3] == "plain words"


def test_field_learns_from_assignments_alone(spark):
    # Credentials made up for this test.
    rows = [(i, f"{words(20)} password=Summer{2000 + i} {words(20)}" if i % 20 == 0 else words(40)) for i in range(2000)]
    field = secret_spans.train_field(spark.createDataFrame(rows, "doc_id long, text string"), most=40)
    text = f"{words(20)} kennwort=Winter2031 {words(20)}"
    assert not secret_spans.pattern_spans(text)
    assert [text[a:b] for a, b in secret_spans.SecretTagger(field).spans(text)] == ["kennwort=Winter2031"]


def test_secrets_that_reach_beyond_a_pattern_are_masked_whole(spark):
    # Credentials made up for this test.
    secret, field = '"abcdef12$%x9Kq"', secret_spans.SecretField()
    for token in (secret, '"abcdef12"'):
        field.weights[secret_spans.token_rows(token, field.words)[0][0], 1] = 9
    docs = spark.createDataFrame([(1, f"my password = {secret} is long"), (2, 'my password = "abcdef12" is short')], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_spans.without_secrets(docs, field).collect()}
    assert masked == {1: 'my [secret]" is long', 2: 'my [secret]" is short'}
    found = {r.doc_id: [s.kind for s in r.found] for r in docs.select("doc_id", secret_spans.secret_spans(field).alias("found")).collect()}
    assert found == {1: ["assign", "field"], 2: ["assign"]}


def test_classifier_on_held_out_documents(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{data}/labels.parquet").toPandas().set_index("doc_id").toxic
    rows = [r for r in toxicity.corpus_toxicity(spark, data).collect() if r.held_out and r.doc_id in labels.index]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.9


def test_long_texts_do_not_shrink_the_classifiers_sample(spark, monkeypatch):
    rows = [(i, "word " * (5000 if i % 4 else 5), i // 4 % 2) for i in range(160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = []
    monkeypatch.setattr(toxicity.TextCnn, "fit", lambda self, texts, labels: fitted.extend(labels))
    toxicity.train_classifier(table.select("doc_id", "text"), table.select("doc_id", "toxic"), most=20)
    assert len(fitted) == 16  # and a fifth is held back
    with pytest.raises(ValueError, match="toxic = 1"):
        toxicity.train_classifier(table.where("toxic = 0 OR length(text) > 10000").select("doc_id", "text"), table.select("doc_id", "toxic"))
