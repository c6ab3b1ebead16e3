"""Tests for diffraction order separation against the inverse of the dense mixing matrix."""

import numpy as np
import pytest

from starstreak.models.orders import separate_orders


@pytest.mark.parametrize("bluest_nm", [1, 90, 300, 700])
@pytest.mark.parametrize("gap", [slice(0), slice(3, 4), slice(2, 70)])
def test_fluxes_and_errors_match_dense_matrix_inverse(bluest_nm, gap):
    rng = np.random.default_rng(0)
    wavelengths = bluest_nm + 1000 * np.sin(np.linspace(0, 1, 120))
    observed_flux, observed_err = rng.uniform(1, 100, (2, 120))
    observed_flux[gap] = np.nan
    valid = ~np.isnan(observed_flux)
    valid_nm = wavelengths[valid]
    widths = np.gradient(wavelengths)[valid]
    mixing_columns = [
        unit_vector
        + 0.4
        * np.interp(valid_nm / 2, valid_nm, unit_vector / widths, left=0)
        * widths
        / 2
        for unit_vector in np.eye(len(valid_nm))
    ]
    inverse = np.linalg.inv(np.transpose(mixing_columns))

    flux, flux_err = separate_orders(observed_flux, observed_err, wavelengths, 0.4)
    np.testing.assert_allclose(flux[valid], inverse @ observed_flux[valid])
    np.testing.assert_allclose(
        flux_err[valid], np.sqrt(inverse**2 @ observed_err[valid] ** 2)
    )
    assert np.isnan(flux[~valid]).all()


@pytest.mark.parametrize(("scale", "ratio"), [(1, 0), (1, np.nan), (np.nan, 0.3)])
def test_flux_is_unchanged_without_ratio_or_wavelengths(scale, ratio):
    observed_flux = np.arange(9.0)
    observed_err = np.ones(9)
    separated = separate_orders(
        observed_flux, observed_err, scale * np.linspace(300, 1100, 9), ratio
    )
    np.testing.assert_array_equal(separated, (observed_flux, observed_err))
