"""Chosen days, their distances and whether another choice would be better, against plain numpy."""

import os

import numpy as np
import pytest

from gridlens.operators.representative_days import representative_days
from gridlens.operators.typical_day import valid_rows
from gridlens.sources.tables import load_tables

from table_rows import make_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_swap_is_much_better(spark, data_root, scale):
    t = load_tables(spark, os.path.join(data_root, scale))
    rows = valid_rows(t).toPandas()
    matrix = rows.pivot_table(index="date", columns=["tech", "subtech", "hour_decimal"], values="energy", aggfunc="sum", fill_value=0.0)
    values = matrix.to_numpy()
    deviation = values.std(axis=0)
    z = (values - values.mean(axis=0)) / np.where(deviation < 1e-9, 1, deviation)
    norms = (z ** 2).sum(axis=1)
    distances = np.maximum(norms[:, None] + norms - 2 * z @ z.T, 0) / z.shape[1]

    found = representative_days(t, 5).toPandas().sort_values("date").reset_index(drop=True)
    assert list(found["date"]) == list(matrix.index)
    place = {d: i for i, d in enumerate(matrix.index)}
    chosen = sorted({place[d] for d in found["representative"]})
    assert len(chosen) == 5
    own = distances[np.arange(len(found)), [place[d] for d in found["representative"]]]
    assert np.allclose(found["distance"], own) and np.allclose(own, distances[chosen].min(axis=0))
    assert (found["days"] == found.groupby("representative")["date"].transform("count")).all()

    total = own.sum()
    for out in chosen:
        rest = distances[[c for c in chosen if c != out]].min(axis=0)
        assert np.minimum(distances, rest).sum(axis=1).min() >= total * 0.999


def test_few_days_stand_for_themselves(spark):
    assert representative_days(make_tables(spark)).isEmpty()
