"""Secrets against look-alikes. All keys and texts here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from shelfcast.llm import secret_scan


def fake_key(seed, size=40):
    return hashlib.sha256(str(seed).encode()).hexdigest()[:size]


@pytest.fixture(scope="module")
def scanner(spark):
    return secret_scan.fit_scanner(secret_scan.example_findings(spark, 3000))


def test_finds_secrets_and_leaves_look_alikes(spark, scanner):
    secrets = {i: fake_key(i) for i in range(1, 6)}
    texts = [
        (1, f'les écoles token = "{secrets[1]}" et plus'), (2, f"| token = \"{secrets[2]}\"### nicht"), (3, f"PASSWORD: {secrets[3]}"),
        (4, f"x api_key={secrets[4]} token = \"{secrets[5]}\""), (10, f"merged in commit {fake_key(10)} today"),
        (11, "call 4913615156729033 now"), (12, f"https://cdn.site.example/js/{fake_key(12, 32)}.js"),
        (13, "reantiontiontiontion of words"), (14, None), (15, ""), (16, "plain words " * 20000), (None, f"token = {fake_key(17)}"),
    ]
    table = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as length", "2 as label")
    found = secret_scan.find_secrets(table, scanner).collect()
    assert {(row.doc_id, row.secret) for row in found} == {(min(i, 4), s) for i, s in secrets.items()} | {(None, fake_key(17))}
    assert secret_scan.find_secrets(table.limit(0), scanner).count() == 0


def test_masks_every_occurrence_and_keeps_all_rows(spark, scanner):
    key = fake_key("twice")
    text = f'token = "{key}" and again token = "{key}" é'
    rows = [(1, text, len(text), "a"), (1, text, len(text), "a"), (2, "clean", 5, None), (3, None, None, "b"), (None, text, len(text), "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, source string")
    out = secret_scan.mask_secrets(table, scanner)
    assert out.columns == table.columns
    masked = text.replace(key, secret_scan.MASK)
    want = [(1, masked, len(masked), "a")] * 2 + rows[2:]
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, want))


def test_finds_passwords_phrases_and_whole_key_blocks(spark, scanner):
    lines = "\n".join(hashlib.sha512(str(i).encode()).hexdigest()[:64] for i in range(12))
    block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----"
    secrets = {1: "tr!9xKw#", 2: "velvet kolibri zandmuur", 3: "h0rse&Qz", 4: block, 5: "gromvelquo"}
    texts = [
        (1, f'password = "{secrets[1]}" in the file'), (2, f'passphrase: "{secrets[2]}"'), (3, f"see postgres://shop:{secrets[3]}@db.example/main now"),
        (4, f"my key\n{block}\nend"), (5, f"DB_PASSWORD={secrets[5]}\n"), (10, 'password = "your password here"'), (11, "password = config.password"),
        (12, "the secret: patience and time"),
    ]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(row.doc_id, row.secret) for row in secret_scan.find_secrets(table, scanner).collect()} == set(secrets.items())


def test_context_reaches_past_other_candidates(spark):
    keys = [fake_key(i, 16) + "1" for i in range(3)]
    text = f"start {keys[0]} {keys[1]} {keys[2]} stop"
    rows = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("position").collect()
    assert [row.candidate for row in rows] == keys
    for row in rows:
        at = text.index(row.candidate)
        assert row.before == text[max(0, at - 60) : at] and row.after == text[at + 17 :][:60]


def test_masking_a_short_password_leaves_longer_words(spark, scanner):
    text = "DB_PASSWORD=gromvel\nthe gromvelins came, mysql://root:gromvel@10.0.0.5/shop"
    (row,) = secret_scan.mask_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), scanner).collect()
    assert row.text == "DB_PASSWORD=[secret]\nthe gromvelins came, mysql://root:[secret]@10.0.0.5/shop"
