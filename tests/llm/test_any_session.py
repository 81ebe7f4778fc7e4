"""Test that text operators handle invalid UTF-8 consistently, regardless of session settings."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import queries
from starloom.llm.fingerprints import fingerprint
from starloom.llm.license_scan import scan_licenses
from starloom.llm.repeated_lines import remove_repeated_lines
from starloom.llm.secret_scan import redact_secrets
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizer import get_tokenizer_path
from starloom.storage.scratch import materialize
from tests.support.sessions import settings

# Synthetic data, including the secret, with two deliberately truncated UTF-8 sequences.
LINE = b"caf\xc3 \xf0\x9f under the MIT License, token = q7Zp2Lx9Vb4Nc8Kd1Rf6Tg3Hj5Mw0YsE\n"

NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.useLargeVarTypes": "true",
}


def counted(documents):
    return count_tokens(documents, get_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.mark.parametrize(
    "operator",
    [
        fingerprint,
        scan_licenses,
        redact_secrets,
        remove_repeated_lines,
        counted,
        queries.training_pieces,
    ],
)
def test_invalid_utf8_is_replaced_under_non_default_settings(spark, operator):
    def run_operator(text_column):
        documents = materialize(
            spark.range(1).select(col("id").alias("doc_id"), text_column)
        )
        return operator(documents).collect()

    expected = run_operator(lit((LINE * 2).decode(errors="replace")).alias("text"))
    with settings(spark, NON_DEFAULT_SETTINGS):
        assert run_operator(lit(LINE * 2).cast("string").alias("text")) == expected
