"""Every job with a SQL statement of its result must match DuckDB on the same tables."""

import os

import pytest

from driftwood.plans import market, movies, postings, speech, tweets
from tests.conftest import data_root
from tests.oracle import assert_same, duck

MODULES = [market, movies, postings, speech, tweets]


def _cases():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((mod.__name__.rsplit(".", 1)[1], name[:-4].lower()))
    return sorted(out)


CASES = _cases()


def test_every_job_has_a_case():
    assert len(CASES) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_matches_sql(spark, folder, module, job):
    root = os.path.join(data_root(), folder)
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    result = getattr(mod, job)(spark, root)
    expected = duck(root, getattr(mod, job.upper() + "_SQL"))
    assert len(expected) > 0
    assert_same(result, expected)
