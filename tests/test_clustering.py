import numpy as np

from streamlearn.operators import kmeans as K


def _points(spark, points, labels):
    rows = [(i, lab, {j: float(v) for j, v in enumerate(p) if v != 0}) for i, (p, lab) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows, "row_key long, label int, features map<int,double>")


def test_rows_without_features_are_counted(spark):
    df = _points(spark, [(0, 0), (0, 1), (4, 0)], [4, 4, 0])
    model = K.KMeansModel(2, centres=[np.array([0.0, 0.5]), np.array([4.0, 0.0])])
    step = K.update(model, df)
    assert step["m"] == [2, 1]
    assert np.allclose(model.centres[0], [0.0, 0.5])


def test_update_moves_centres_to_the_mean_of_their_rows(spark):
    points = np.random.default_rng(5).normal(size=(200, 4))
    df = _points(spark, [tuple(p) for p in points], [0] * 200).repartition(7)
    start = points[:2].copy()
    model = K.KMeansModel(4, centres=[c.copy() for c in start])
    step = K.update(model, df)
    nearest = ((points[:, None] - start) ** 2).sum(axis=2).argmin(axis=1)
    assert step["m"] == np.bincount(nearest).tolist()
    for k in range(2):
        mean = points[nearest == k].mean(axis=0)
        assert np.allclose(model.centres[k], mean)
        assert np.isclose(step["shift"][k], np.linalg.norm(mean - start[k]))
