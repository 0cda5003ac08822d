import numpy as np
import pytest

from cashtide.llm.queries import whitened_embeddings
from cashtide.llm.whitening import divide_by_triangle, fit_whitening
from tests.llm.support import with_extra_columns
from tests.support.compare import records, run_sql, collect_sorted_tuples
from tests.support.rows import make_df

EMBEDDINGS = "vec_id bigint, embedding array<double>"


def embeddings(spark, matrix: np.ndarray):
    return make_df(spark, EMBEDDINGS, list(enumerate(matrix.tolist()))).coalesce(3)


def make_matrix_with_stddevs(stddevs: np.ndarray, n_rows: int = 400) -> np.ndarray:
    """Return a centred matrix whose principal components have the given standard deviations."""
    rng = np.random.default_rng(len(stddevs))
    noise = rng.normal(size=(n_rows, len(stddevs)))
    u = np.linalg.qr(noise - noise.mean(axis=0))[0]
    vt = np.linalg.qr(noise[:99].T)[0]
    return u * stddevs * np.sqrt(n_rows) @ vt


def collect_whitened_matrix(model, df) -> np.ndarray:
    whitened = collect_sorted_tuples(model.apply(df).select("vec_id", "whitened"))
    return np.array([vector for _, vector in whitened])


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_triangular_solve_inverts_multiplication(width):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(9, width))
    upper = np.linalg.qr(rng.normal(size=(99, width)))[1]
    assert divide_by_triangle(matrix @ upper, upper) == pytest.approx(matrix)


@pytest.mark.parametrize(("narrowest", "passes"), [(1e-2, 2), (1e-11, 3)])
def test_recovers_stddevs_even_with_ill_conditioned_covariance(
    spark, narrowest, passes
):
    stddevs = np.geomspace(1, narrowest, 8)
    matrix = make_matrix_with_stddevs(stddevs)
    df = embeddings(spark, matrix)
    model = fit_whitening(df)
    assert (
        model.spreads == pytest.approx(stddevs, rel=1e-4, abs=0)
        and model.passes == passes
    )
    error = np.abs(
        np.cov(collect_whitened_matrix(model, df).T, bias=True) - np.eye(8)
    ).max()
    assert max(error, model.identity_error(df)) < 1e-15 / narrowest * 10
    min_eigenvalue = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0]
    assert (abs(min_eigenvalue / narrowest**2 - 1) > 1) == (passes > 2)


@pytest.mark.parametrize(("unit", "offset"), [(1, 2.0**50), (1e200, 0), (1e-200, 0)])
def test_whitening_is_invariant_to_offset_and_scale(spark, unit, offset):
    matrix = np.round(make_matrix_with_stddevs(np.array([90.0, 30, 9])))
    transformed_df = embeddings(spark, matrix * unit + offset)
    u = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)[0]
    actual = collect_whitened_matrix(
        fit_whitening(transformed_df, components=2), transformed_df
    )
    assert np.abs(actual) == pytest.approx(np.abs(u[:, :2]) * 20, abs=1e-9)


def test_drops_zero_variance_directions_and_keeps_tied_components_orthonormal(spark):
    grid = np.array([(a, b) for a in range(-3, 4) for b in range(-3, 4)], float)
    df = embeddings(spark, np.column_stack([grid, grid, np.full(49, 0.1)]))
    model = fit_whitening(df)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert np.cov(collect_whitened_matrix(model, df).T, bias=True) == pytest.approx(
        np.eye(2), abs=1e-9
    )


def test_identity_error_measures_drift_on_new_data(spark):
    matrix = make_matrix_with_stddevs(np.array([3.0, 2, 1]))
    model = fit_whitening(embeddings(spark, matrix))
    assert model.identity_error(embeddings(spark, 2 * matrix + 5)) == pytest.approx(3)


def test_ignores_invalid_vectors_and_counts_duplicate_rows(spark):
    valid_rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [3.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0] * 50_000,
        [9.0],
    ]
    df = make_df(spark, EMBEDDINGS, [*valid_rows, *enumerate(invalid_vectors, start=2)])
    df = with_extra_columns(df, "whitened vector width count pos col")
    model = fit_whitening(df)
    assert (model.n, model.whole_sums()) == (3, [3, 3])
    assert collect_sorted_tuples(
        model.apply(df).select("vec_id", "whitened", "vector")
    ) == [
        (None, [pytest.approx(2**0.5)], "extra"),
        *[(1, [pytest.approx(-(0.5**0.5))], "extra")] * 2,
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.1]], [[0.5, 0.1]] * 7])
def test_input_without_variance_returns_no_rows(spark, tmp_path, vectors):
    df = make_df(spark, EMBEDDINGS, list(enumerate(vectors)))
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_sample_embeddings_match_eigendecomposition(spark, sample_dir):
    input_rows = run_sql(sample_dir, "FROM embeddings ORDER BY vec_id")
    quantised = (
        np.floor(64 * np.array([row["embedding"] for row in input_rows])).astype(int)
        + 10**6
    )
    n = len(quantised)
    scaled_deviations = len(quantised) * quantised - quantised.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / n**3
    )
    top_idx = np.argsort(-variances)[:32]

    rows = records(
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component")
    )
    assert [tuple(row.values())[:4] for row in rows] == [
        (row["vec_id"], component, n, squared_norm)
        for row, squared_norm in zip(input_rows, (scaled_deviations**2).sum(axis=1))
        for component in range(1, 33)
    ]
    whitened, explained, errors = (
        np.reshape([row[name] for row in rows], (n, 32))
        for name in ("whitened", "explained", "identity_error")
    )
    expected = (
        scaled_deviations / n @ eigenvectors[:, top_idx] / np.sqrt(variances[top_idx])
    )
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(0)), abs=1e-9
    )
    assert explained == pytest.approx(
        np.tile(variances[top_idx] / variances.sum(), (n, 1)), rel=1e-12
    )
    assert errors.min() == errors.max() < 1e-12
