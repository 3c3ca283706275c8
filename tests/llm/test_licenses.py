import hashlib
import random
import textwrap
from importlib.resources import files

from earshot.llm.license_catalogue import read_catalogue
from earshot.llm.licenses import scan_licenses
from earshot.llm.queries import document_licenses, read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, final_plan

TEXTS = {
    file.name[:-4]: file.read_text()
    for file in (files("earshot.llm") / "license_texts").iterdir()
}


def scan(spark, texts, catalogue=None):
    rows = sorted(scan_licenses(corpus(spark, enumerate(texts)), catalogue).collect())
    return [(row.license_id, row.licenses) for row in rows]


def test_detects_all_bundled_licenses(spark):
    assert [license_id for license_id, _ in scan(spark, TEXTS.values())] == list(TEXTS)


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    # The copyright holders are fictitious.
    variants = [
        f"MIT License\r\n\r\nCopyright (c) 2021 Example Ltd.\r\n© 2022 Another\r\n\r\n{mit}",
        textwrap.indent(textwrap.fill(mit, 31), " * "),
        mit.upper()
        .replace("SUBLICENSE", "Sub-licence")
        .replace(" AND ", " & ")
        .replace('"', "“"),
        "Copyright 1999 Example\nAll rights reserved.\n"
        + bsd.replace("1.", "*").replace("2.", "(b)"),
        bsd.replace("holder", "owner"),
    ]
    assert [license_id for license_id, _ in scan(spark, variants)] == ["MIT"] * 3 + [
        "BSD-3-Clause"
    ] * 2


def test_modified_terms_do_not_match(spark):
    modified_texts = [
        TEXTS["MIT"].replace("is hereby", "is not"),
        TEXTS["MIT"] + "No selling.",
        "Not released under MIT.",
    ]
    assert scan(spark, modified_texts) == [(None, [])] * 3


def test_detects_line_and_paragraph_notices_in_long_text(spark):
    text = generate_text(random.Random(0), 100_000)
    text += "\n\n# Licenced under the Apache\n# Licence, v2\n\nend\nReleased under MIT"
    assert scan(spark, [text]) == [(None, ["Apache-2.0", "MIT"])]


def test_reads_custom_catalogue_from_directory(spark, tmp_path):
    for name, text in [
        ("Own-2.0", "Do as you like."),
        ("Own-1.0", "Do as you like!"),
        ("Blank", ""),
    ]:
        (tmp_path / f"{name}.txt").write_text(text)
    matches = scan(spark, ["do as\nyou like", ""], read_catalogue(spark, str(tmp_path)))
    assert matches == [("Own-1.0", ["Own-1.0"]), (None, [])]


def test_edge_case_rows_have_digest_and_no_license(spark):
    documents = with_conflicting_columns(
        corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "word"), (None, "No id.")])
    )
    result = scan_licenses(documents).collect()
    digests = {row.doc_id: row.canonical_sha256 for row in result}

    assert bag(row[2:] for row in result) == bag(
        [(None, [])] * (len(EDGE_CASE_TEXTS) + 1)
    )
    assert digests[0] == digests[1] == digests[2] == hashlib.sha256(b"").hexdigest()
    assert digests[None] == hashlib.sha256(b"noid").hexdigest()
    assert scan(spark, []) == []


def test_query_detects_notices_without_python_udfs(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.01")
    license_by_keyword = {
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
        "MIT License": "MIT",
    }
    result = document_licenses(spark, data_dir)
    detected = {
        row.doc_id: set(row.licenses) & set(license_by_keyword.values())
        for row in result.collect()
    }
    documents = read(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert detected == {
        doc_id: {
            license_id
            for keyword, license_id in license_by_keyword.items()
            if keyword in text
        }
        for doc_id, text in documents
    }
    assert "Python" not in final_plan(result)
