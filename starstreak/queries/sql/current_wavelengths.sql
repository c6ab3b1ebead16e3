-- Each sample's wavelength by the grating equation.
SELECT path, d, disperser, samples.lambda_nm AS saved_lambda_nm,
       1e6 * sin(atan((floor(cx + 0.5) + d - cx) * pixel_mm / distance_mm))
           / lines_per_mm AS lambda_nm
FROM $distinct_samples AS samples LEFT JOIN $usable_dispersers USING (disperser)
