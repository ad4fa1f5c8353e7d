"""Each job's rows equal the DuckDB statement of what it returns."""

import os

import pytest

from convorec.plans import engagement, sql_statements as sql, search
from tests.conftest import data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    base = data_dir()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_cosine_top_k_matches_sql(spark, folder):
    """Hits agree on similarity at every rank; hit ids agree wherever no near-tie exists."""
    path = _folder(folder)
    con = duck_for(path)
    sp = search.cosine_top_k(spark, path).toPandas()
    dk = con.sql(sql.COSINE_TOP_K).df()
    assert len(sp) == len(dk)
    m = sp.merge(dk, on=["user_id", "hit_rank"], suffixes=("_s", "_d"))
    assert len(m) == len(dk)
    assert (abs(m["similarity_s"] - m["similarity_d"]) <= 1e-9).all()
    sims = dk.sort_values(["user_id", "hit_rank"])
    prev = sims.groupby("user_id")["similarity"].shift(1)
    nxt = sims.groupby("user_id")["similarity"].shift(-1)
    clear = sims[((prev - sims["similarity"]).abs().fillna(1) > 1e-9) & ((sims["similarity"] - nxt).abs().fillna(1) > 1e-9)]
    chk = clear.merge(sp, on=["user_id", "hit_rank"], suffixes=("_d", "_s"))
    assert (chk["hit_seq_d"] == chk["hit_seq_s"]).all()
