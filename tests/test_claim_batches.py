"""Claims judged batch by batch against a plain walk over all of them."""

import datetime
import random
from decimal import Decimal

import pytest
from wikitally.plans import claims as book
from wikitally.streaming.claims import incremental_claims

EVENT = ("seq long, block_time timestamp_ntz, tx_hash string, log_index int, kind string, operator string, from_account string, "
         "to_account string, token_ids array<string>, amounts array<decimal(38,0)>")
CLAIM = "seq long, submitted_at timestamp_ntz, recipient string, subject string, amount decimal(38,0)"
DAY = datetime.datetime(2025, 12, 1)


@pytest.fixture
def rows(spark):
    """Made-up claims on a few subjects, one of them popular, over a ledger in which two subjects have supply."""
    from hashlib import sha256
    draw = random.Random(1)
    tokens = {s: sha256(s.encode()).hexdigest() for s in ("hot", "a", "b", "burned", "A", "é", "sold")}
    events = [(1, DAY, "0x1", 0, "mint_batch", "o", None, "x", [tokens["sold"], tokens["burned"]], [Decimal(7), Decimal(5)]),
              (2, DAY, "0x2", 0, "burn", "o", "x", None, [tokens["burned"]], [Decimal(5)]),
              (3, DAY, "0x3", 0, "mint", "o", None, "x", [tokens["a"]], [])]
    pending = [(100 + i, DAY, f"r{i}", "hot" if i % 2 else draw.choice(sorted(tokens)), Decimal(draw.choice([0, 0, 5000])))
               for i in range(90)]
    supply, want = {tokens["sold"]: 7}, []
    for seq, _, _, subject, amount in pending:
        token, found = tokens[subject], supply.get(tokens[subject], 0)
        want.append((seq, token, found == 0, found))
        supply[token] = found + (amount if found == 0 else 0)
    return spark.createDataFrame(events, EVENT), pending, want, supply


def decided(spark, store):
    return sorted((r.seq, r.token_id, r.admitted, int(r.existing_supply)) for r in book.decisions(spark, store).collect())


def test_the_stream_resumes_after_a_stop(spark, rows, tmp_path):
    events, pending, want, _ = rows
    source, store, checkpoint = (str(tmp_path / n) for n in ("claims", "store", "checkpoint"))
    for start in (0, 30, 60):
        claims = spark.createDataFrame(pending[start:start + 30], CLAIM)
        claims.coalesce(1).write.mode("append").parquet(source)
        incremental_claims(spark, source, claims.schema, events, store, checkpoint)
    assert decided(spark, store) == want
