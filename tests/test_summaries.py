from collections import defaultdict

from cairn.plans import clustering, models, restarts, students
from tests.oracle import assert_matches


def test_failing_rate_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches(students.failing_rate_by_category(spark, folder), folder, students.FAILING_RATE_BY_CATEGORY_SQL)


def test_cluster_sizes_follow_the_statistics(spark, small_dir):
    sizes = defaultdict(list)
    for r in clustering.lloyd_cluster_stats(spark, small_dir).collect():
        sizes[r.request_id, r.iteration].append(r.n)
    got = clustering.cluster_size_balance(spark, small_dir).collect()
    assert {(r.request_id, r.iteration): (r.n_points, r.smallest, r.largest) for r in got} == {
        key: (sum(n), min(n), max(n)) for key, n in sizes.items()}
    vanished = defaultdict(list)
    for r in sorted(got):
        vanished[r.request_id].append(r.n_vanished)
    assert all(v == sorted(v) and v[0] >= 0 for v in vanished.values())


def test_best_restart_is_the_lowest_run(spark, small_dir):
    runs = defaultdict(list)
    for r in restarts.kmeans_restart_runs(spark, small_dir).collect():
        runs[r.request_id].append(r)
    best = defaultdict(list)
    for r in restarts.kmeans_best_restart(spark, small_dir).collect():
        best[r.request_id].append(r)
    assert set(best) == set(runs)
    for request, rows in best.items():
        low = min(r.final_distance for r in runs[request])
        first = min(r.run for r in runs[request] if r.final_distance <= low * (1 + 1e-9))
        run = next(r for r in runs[request] if r.run == first)
        assert {(r.run, r.iterations) for r in rows} == {(first, run.iterations)} and len(rows) == run.n_clusters


def test_importances_add_up(spark, small_dir):
    found = models.decision_tree_feature_importance(spark, small_dir).collect()
    used = {r.feature for r in models.decision_tree_structure(spark, small_dir).collect() if r.feature}
    assert [r.slot for r in found] == list(range(5)) and abs(sum(r.importance for r in found) - bool(used)) < 1e-9
    assert {r.feature for r in found if r.importance > 0} == used
