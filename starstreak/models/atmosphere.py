"""Fit a physical atmosphere model to every saved spectrum, jointly with the instrument response.

The attenuation, `-ln(flux / ref_flux)`, is modelled as the sum of

- the disperser's response, a smooth curve shared by all its spectra;
- Rayleigh scattering, fixed by the logged pressure (Hansen & Travis 1974);
- aerosols, a power law whose optical depth at 550 nm is fitted;
- the broad ozone Chappuis band, in Dobson units;
- the 942 nm water band, whose depth grows as a power of the slant column (Bruegge et al. 1992);
- the oxygen A band, a nuisance term fitted only to avoid biasing the others;
- instrument-dependent, area-preserving corrections to the shapes of these two bands;
- cloud, which attenuates all wavelengths equally.

Each spectrum's atmosphere varies around a mean that is fitted jointly with the response; only the
airmass dependence separates the two. The model is linear with Gaussian priors, so the same method
scales from a few spectra to millions: build each spectrum's normal equations, marginalize out its
local parameters, then sum per disperser and solve. The response uncertainty is propagated to every
spectrum's errors, and absorbers are constrained to be non-negative.
"""

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from numpy.polynomial.hermite_e import hermevander
from numpy.polynomial.legendre import legvander
from pyspark.sql import DataFrame

from starstreak.functions.paths import tag_from_path
from starstreak.functions.sql import aliased_columns, named_struct
from starstreak.operators.batches import map_batches, to_numpy_matrix, to_numpy_vector
from starstreak.operators.extinction import AEROSOL_EXPONENT, PIVOT_NM
from starstreak.operators.gratings import with_nominal_throughput
from starstreak.operators.lookup import broadcast_if_small
from starstreak.scratch import checkpoint_df, pins_result

# Centre and standard deviation in nm of each band, at the spectrograph's resolution.
_OZONE_BAND = (595.0, 58.0)
_OXYGEN_BAND = (762.0, 12.0)
_WATER_BAND = (940.0, 17.0)

_OZONE_OPTICAL_DEPTH_PER_DOBSON = 1.37e-4
_WATER_DEPTH_AT_1_MM = 0.176
_CURVE_OF_GROWTH_EXPONENT = 0.6
_SEA_LEVEL_HPA = 1013.25
_RANGE_NM = (300, 1200)
_HORIZON_AIRMASS = 40

# Prior widths of the Gauss-Hermite corrections to a band's nominal shape.
_BAND_SHAPE_SIGMAS = {"shift": 0.2, "blur": 0.1, "skew": 0.03, "wings": 0.01}

# For each term: prior mean, sigma of the site mean, and per-spectrum scatter around the site mean.
_PRIORS = {
    "cloud": (0.0, 0.2, 1.0),
    "aerosol": (0.05, 0.1, 0.1),
    "ozone_du": (300.0, 100.0, 50.0),
    "water_depth": (0.3, 0.5, 0.5),
    **{
        f"water_{term}": (0.0, sigma, sigma)
        for term, sigma in _BAND_SHAPE_SIGMAS.items()
    },
    "oxygen_depth": (0.2, 0.5, 0.3),
    **{
        f"oxygen_{term}": (0.0, sigma, sigma)
        for term, sigma in _BAND_SHAPE_SIGMAS.items()
    },
}
_USUAL, _MEAN_SIGMA, _SCATTER = np.array(list(_PRIORS.values())).T
_ABSORBER_INDICES = np.flatnonzero(_USUAL > 0)
_RESULT_COLUMNS = [
    name + suffix
    for name in ("cloud", "aerosol", "ozone_du")
    for suffix in ("", "_err")
]

# Prior widths of the Legendre coefficients of the log response, relative to the nominal throughput.
# A less flexible curve would cause unmodelled response to be misattributed to ozone.
_RESPONSE_SIGMA = np.array([0.4, 1.5, 1.5, 0.6, 0.4, 0.3, 0.2, 0.1, 0.1, 0.05, 0.05])
_DEFAULT_LEVEL_SIGMA = 3.0
_MAX_LEVEL_ERROR = 0.5

# Parameters are in units of their prior widths. The equations' columns are ordered as: shared
# parameters (response and mean atmosphere), observations, local parameters (offsets from the mean).
_N_SHARED_PARAMS = len(_RESPONSE_SIGMA) + len(_PRIORS)
_KEPT = slice(_N_SHARED_PARAMS + 1)
_OWN = slice(_N_SHARED_PARAMS + 1, None)

_MODEL_ERROR = 0.02
_OUTLIER_THRESHOLD_SIGMAS = 3.0
_IRLS_ITERATIONS = 5
_MIN_SAMPLES = 10

_FIT_INPUTS = [
    "wavelengths",
    "losses",
    "errors",
    "airmass",
    "pressure_hpa",
    "n_samples",
]
_WORKING_BYTES = "1000 * (n_samples + 30)"


def rayleigh_optical_depth(
    wavelength_nm: np.ndarray, pressure_hpa: np.ndarray
) -> np.ndarray:
    """Return the zenith optical depth of Rayleigh scattering."""
    inverse_square = (1000 / wavelength_nm) ** 2
    dispersion = 1 + 0.0113 * inverse_square + 0.00013 * inverse_square**2
    return 0.008569 * inverse_square**2 * dispersion * pressure_hpa / _SEA_LEVEL_HPA


def _build_design_matrix(wavelength_nm: np.ndarray, airmass: np.ndarray) -> np.ndarray:
    """Return the attenuation per unit of each fitted term, in `_PRIORS` order."""

    def build_band_basis(
        centre: float, sigma: float, scale: np.ndarray
    ) -> list[np.ndarray]:
        """Return a Gaussian profile followed by its Gauss-Hermite shape corrections."""
        offset = (wavelength_nm - centre) / sigma
        gaussian = scale * np.exp(-0.5 * offset**2)
        return list(
            gaussian * np.moveaxis(hermevander(offset, len(_BAND_SHAPE_SIGMAS)), -1, 0)
        )

    terms = [
        np.ones_like(wavelength_nm),
        airmass * (wavelength_nm / PIVOT_NM) ** AEROSOL_EXPONENT,
        build_band_basis(*_OZONE_BAND, airmass * _OZONE_OPTICAL_DEPTH_PER_DOBSON)[0],
        *build_band_basis(*_WATER_BAND, airmass**_CURVE_OF_GROWTH_EXPONENT),
        *build_band_basis(*_OXYGEN_BAND, airmass**_CURVE_OF_GROWTH_EXPONENT),
    ]
    return np.stack(terms, axis=-1)


def _to_square_matrices(column: pa.ListArray) -> np.ndarray:
    """Reshape a column of flattened square matrices into a 3D array."""
    flat = to_numpy_matrix(column)
    size = round(flat.shape[1] ** 0.5)
    return flat.reshape(len(flat), size, size)


def _compute_local_covariance(equations: np.ndarray) -> np.ndarray:
    return np.linalg.inv(equations[:, _OWN, _OWN] + np.eye(len(_PRIORS)))


def _build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
    """Build each spectrum's weighted normal equations, augmented with its observations.

    Iteratively reweighted least squares on each spectrum downweights outliers such as spikes.
    """
    wavelengths = to_numpy_matrix(batch["wavelengths"])
    airmass = to_numpy_vector(batch["airmass"])[:, None]
    scattering = rayleigh_optical_depth(
        wavelengths, to_numpy_vector(batch["pressure_hpa"])[:, None]
    )
    terms = _build_design_matrix(wavelengths, airmass)
    observed = to_numpy_matrix(batch["losses"]) - airmass * scattering - terms @ _USUAL
    response = legvander(
        np.interp(wavelengths, _RANGE_NM, (-1, 1)), len(_RESPONSE_SIGMA) - 1
    )
    columns = (
        response * _RESPONSE_SIGMA,
        terms * _MEAN_SIGMA,
        observed[..., None],
        terms * _SCATTER,
    )
    inverse_sigma = 1 / np.hypot(to_numpy_matrix(batch["errors"]), _MODEL_ERROR)
    rows = np.nan_to_num(np.concatenate(columns, axis=-1) * inverse_sigma[..., None])

    design = np.delete(rows, _N_SHARED_PARAMS, axis=-1)
    target = rows[..., _N_SHARED_PARAMS, None]
    weights = np.ones_like(target)
    for _ in range(_IRLS_ITERATIONS):
        weighted = (design * weights).mT
        solution = np.linalg.solve(
            weighted @ design + np.eye(design.shape[-1]), weighted @ target
        )
        weights = 1 / np.maximum(
            ((target - design @ solution) / _OUTLIER_THRESHOLD_SIGMAS) ** 2, 1
        )
    return (rows * weights).mT @ rows


def _marginalize_local_params(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Eliminate each spectrum's local parameters, leaving equations in the shared parameters."""
    equations = _build_normal_equations(batch)
    coupling = equations[:, _OWN, _KEPT]
    schur_complement = (
        equations[:, _KEPT, _KEPT]
        - coupling.mT @ _compute_local_covariance(equations) @ coupling
    )
    return {"evidence": schur_complement.reshape(len(batch), -1)}


def _solve_shared_params(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Solve for each disperser's `shared` parameters from the summed equations of its spectra."""
    equations = _to_square_matrices(batch["evidence"])
    information = equations[:, :-1, :-1] + np.eye(_N_SHARED_PARAMS)
    missing_nominal = np.isnan(to_numpy_vector(batch["nominal"]))
    information[missing_nominal, 0, 0] += (
        _RESPONSE_SIGMA[0] / _DEFAULT_LEVEL_SIGMA
    ) ** 2 - 1
    covariance = np.linalg.inv(information)
    return {
        "shared": np.matvec(covariance, equations[:, :-1, -1]),
        "covariance": covariance.reshape(len(batch), -1),
        "level_err": _RESPONSE_SIGMA[0] * np.sqrt(covariance[:, 0, 0]),
    }


def _constrain_nonnegative_absorbers(
    values: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Return the most probable parameters subject to non-negative absorbers.

    Tries every active set of absorbers fixed at zero, adjusting the other parameters according to
    their covariance. The feasible candidate with the lowest cost is the optimum.
    """
    best = values.copy()
    min_cost = np.where((values[:, _ABSORBER_INDICES] >= 0).all(axis=1), 0, np.inf)
    subsets = (
        combinations(_ABSORBER_INDICES, n + 1) for n in range(len(_ABSORBER_INDICES))
    )
    for active_set in map(list, chain.from_iterable(subsets)):
        multipliers = np.linalg.solve(
            covariance[:, active_set][:, :, active_set], values[:, active_set, None]
        )[..., 0]
        candidate = values - np.matvec(covariance[:, :, active_set], multipliers)
        candidate[:, active_set] = 0
        cost = np.vecdot(values[:, active_set], multipliers)
        is_better = (candidate[:, _ABSORBER_INDICES] >= 0).all(axis=1) & (
            cost < min_cost
        )
        best[is_better], min_cost[is_better] = candidate[is_better], cost[is_better]
    return best


def _fit_spectra(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Fit each spectrum, given its disperser's shared parameters and their covariance."""
    equations = _build_normal_equations(batch)
    shared = to_numpy_matrix(batch["shared"])
    local_covariance = _compute_local_covariance(equations)
    sensitivity = -local_covariance @ equations[:, _OWN, _KEPT]
    augmented_shared = np.column_stack([shared, -np.ones(len(batch))])
    solution = np.hstack([augmented_shared, np.matvec(sensitivity, augmented_shared)])
    chi2 = np.vecdot(solution, np.matvec(equations, solution))
    reduced_chi2 = np.maximum(chi2, 0) / (
        to_numpy_vector(batch["n_samples"]) - len(_PRIORS)
    )

    to_mean = np.hstack(
        [np.zeros((len(_PRIORS), len(_RESPONSE_SIGMA))), np.diag(_MEAN_SIGMA)]
    )
    jacobian = to_mean + _SCATTER[:, None] * sensitivity[..., :-1]
    covariance = jacobian @ _to_square_matrices(batch["covariance"]) @ jacobian.mT
    inflation = np.maximum(reduced_chi2, 1)[:, None, None]
    covariance += np.outer(_SCATTER, _SCATTER) * local_covariance * inflation
    unconstrained = _USUAL + shared @ to_mean.T + _SCATTER * solution[:, _OWN]
    values = _constrain_nonnegative_absorbers(unconstrained, covariance)
    errors = np.sqrt(covariance.diagonal(axis1=1, axis2=2))
    return {
        **dict(zip(_PRIORS, values.T, strict=True)),
        **{f"{name}_err": error for name, error in zip(_PRIORS, errors.T, strict=True)},
        "reduced_chi2": reduced_chi2,
    }


def _aggregate_losses(calibrated: DataFrame, dispersers: DataFrame) -> DataFrame:
    """Collect valid samples into one row per spectrum, with any skip reason in `obstacle`."""
    sample = named_struct(
        nm="lambda_nm",
        loss="ln(ref_flux) - ln(flux)",
        error="coalesce(flux_err / flux, 0D)",
    )
    is_valid = f"flux > 0 AND ref_flux > 0 AND lambda_nm BETWEEN {_RANGE_NM[0]} AND {_RANGE_NM[1]}"
    valid_samples = f"sort_array(collect_list({sample}) FILTER (WHERE {is_valid}))"
    metadata_aggs = {
        name: f"min({name})" for name in ("night", "target", "disperser", "airmass")
    }
    spectra_df = calibrated.groupBy("path").agg(
        *aliased_columns(**metadata_aggs, usable=valid_samples)
    )
    centre, sigma = _WATER_BAND
    return with_nominal_throughput(spectra_df, dispersers).selectExpr(
        "path",
        *metadata_aggs,
        "nominal",
        f"""CASE WHEN size(usable) < {_MIN_SAMPLES} THEN 'too_few_samples'
                 WHEN (airmass > 0 AND airmass <= {_HORIZON_AIRMASS}) IS NOT TRUE THEN 'no_airmass'
                 WHEN disperser IS NULL THEN 'no_response' END AS obstacle""",
        f"{tag_from_path('path')} AS tag",
        "size(usable) AS n_samples",
        f"exists(usable.nm, nm -> abs(nm - {centre}D) <= {sigma}D) AS sees_water",
        "usable.nm AS wavelengths",
        "transform(usable.loss, loss -> loss + coalesce(ln(nominal), 0D)) AS losses",
        "usable.error AS errors",
    )


def _fit_responses(spectra_df: DataFrame) -> DataFrame:
    """Fit shared parameters per disperser, dropping dispersers with a poorly constrained level."""
    group_keys = ["disperser", "nominal"]
    marginalized_df = map_batches(
        spectra_df,
        _marginalize_local_params,
        "evidence array<double>",
        _FIT_INPUTS,
        group_keys,
        _WORKING_BYTES,
    )
    cells_df = marginalized_df.selectExpr(
        *group_keys, "posexplode(evidence) AS (cell, value)"
    )
    totals_df = cells_df.groupBy(*group_keys, "cell").agg(
        *aliased_columns(value="sum(value)")
    )
    systems_df = totals_df.groupBy(*group_keys).agg(
        *aliased_columns(evidence="sort_array(collect_list(struct(cell, value))).value")
    )
    schema = "shared array<double>, covariance array<double>, level_err double"
    solved_df = map_batches(
        systems_df, _solve_shared_params, schema, ["evidence", "nominal"], ["disperser"]
    )
    return solved_df.filter(f"level_err <= {_MAX_LEVEL_ERROR}")


def _water_mm_expr(band_depth: str) -> str:
    """Return SQL converting zenith band depth to mm of water; null if the band isn't covered."""
    water_column = f"pow(({band_depth}) / {_WATER_DEPTH_AT_1_MM}D, 1 / {_CURVE_OF_GROWTH_EXPONENT}D)"
    return f"IF(sees_water, {water_column}, NULL)"


@pins_result
def fit_atmospheres(
    calibrated: DataFrame,
    dispersers: DataFrame,
    entries: DataFrame,
    site_pressure_hpa: float = 780.0,
) -> DataFrame:
    """Return one row per spectrum with fitted water column, ozone, aerosols, cloud and errors.

    `calibrated` holds `calibrated_samples` with `flux_err`. `site_pressure_hpa` is the fallback
    when the logbook has no pressure. Cloud is degenerate with instrument throughput, so its optical
    depth is relative to the disperser's average exposure, and negative for a clearer one.

    The values are null unless `status` is `fitted`, and water is null if its band isn't covered.
    `no_response` marks a spectrum with no disperser, or whose disperser has neither a nominal
    throughput nor enough exposures to estimate one.
    """
    pressures_df = entries.filter("pressure BETWEEN 300 AND 1100").select(
        "tag", "pressure"
    )
    joined_df = _aggregate_losses(calibrated, dispersers).join(
        pressures_df, "tag", "left"
    )
    pressure_expr = f"coalesce(pressure, {site_pressure_hpa}D) AS pressure_hpa"
    spectra_df = checkpoint_df(joined_df.selectExpr("*", pressure_expr))
    valid_df = spectra_df.filter("obstacle IS NULL")
    fit_columns = [*_RESULT_COLUMNS, "water_depth", "water_depth_err", "reduced_chi2"]
    fitted_df = map_batches(
        valid_df.join(broadcast_if_small(_fit_responses(valid_df)), "disperser"),
        _fit_spectra,
        ", ".join(f"{name} double" for name in fit_columns),
        inputs=[*_FIT_INPUTS, "shared", "covariance"],
        keep=["path"],
        row_bytes=_WORKING_BYTES,
    )
    water_expr = _water_mm_expr("water_depth")
    water_upper_expr = _water_mm_expr("water_depth + water_depth_err")
    return spectra_df.join(fitted_df, "path", "left").selectExpr(
        *("path", "night", "target", "airmass", "pressure_hpa"),
        "coalesce(obstacle, IF(cloud IS NULL, 'no_response', 'fitted')) AS status",
        "n_samples",
        f"{water_expr} AS water_mm",
        f"{water_upper_expr} - {water_expr} AS water_mm_err",
        *_RESULT_COLUMNS,
        "reduced_chi2",
    )
