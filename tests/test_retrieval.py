"""Features as known at one moment, against plain loops over the stored snapshots."""

import datetime
import itertools

import numpy as np
import pytest

from vantage import schemas
from vantage.plans import monitoring, retrieval
from vantage.sources import tables


def newest(rows, moment):
    """Each applicant's snapshots of the latest time up to ``moment``."""
    found = {}
    for row in rows:
        key, time = row.sk_id_curr, row.feature_timestamp
        if key is None or time is None or time > moment:
            continue
        if key not in found or time > found[key][0].feature_timestamp:
            found[key] = [row]
        elif time == found[key][0].feature_timestamp:
            found[key].append(row)
    return found


def joined(groups, ids):
    """Each applicant's newest rows of all groups side by side, if there is an application snapshot."""
    for key in ids & set(groups[0]):
        for parts in itertools.product(*(g.get(key, [None]) for g in groups)):
            known = {k: v for part in parts if part for k, v in part.asDict().items()}
            yield (key, parts[0].feature_timestamp, *(known.get(f) for f in schemas.FEATURES))


def same(frame, rows):
    assert sorted(map(repr, map(tuple, frame.collect()))) == sorted(map(repr, rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_at_one_moment(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    stored = [tables.history(spark, root, g).collect() for g in schemas.GROUPS]
    groups = [newest(rows, datetime.datetime.fromisoformat(retrieval.AS_OF)) for rows in stored]
    same(retrieval.features_as_of(spark, root), [tuple(r) for rows in groups[0].values() for r in rows])

    asked = {r[0] for r in tables.score_requests(spark, root).select("sk_id_curr").collect()} - {None}
    same(retrieval.training_feature_set(spark, root), joined(groups, asked))

    entities = {r.sk_id_curr: r for r in retrieval.entity_table(spark, root).collect()}
    labelled = ((*row, entities[row[0]].target) for row in joined(groups, set(entities)))
    same(retrieval.labelled_training_set(spark, root), labelled)

    audit = []
    for group, found in zip(schemas.GROUPS, groups):
        sizes = [len(found[k]) for k in asked & set(found)]
        audit.append((group.table, len(asked), len(sizes), sum(sizes), 0, sum(n > 1 for n in sizes)))
    same(retrieval.retrieval_audit(spark, root), audit)

    groups = [newest(rows, datetime.datetime.fromisoformat(monitoring.NOW)) for rows in stored]
    day = {k: e.application_date.toordinal() for k, e in entities.items() if e.application_date}
    cut = np.quantile(list(day.values()), 0.7)
    periods = [
        (row[0], "reference" if day[row[0]] <= cut else "current", *(x or 0 for x in row[2:]))
        for row in joined(groups, set(day))
    ]
    frame = monitoring.reference_and_current(spark, root).select("sk_id_curr", "period", *schemas.FEATURES)
    assert sorted(map(tuple, frame.collect())) == sorted(periods)
