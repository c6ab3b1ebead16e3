-- The samples that measure the atmosphere, with the log of their transmission.
SELECT path, night, (20 * floor(lambda_nm / 20))::INTEGER AS bin_nm, airmass,
       ln(flux / (ref_flux * throughput)) AS log_t
FROM $calibrated_samples JOIN $usable_dispersers USING (disperser)
WHERE flux > 0 AND ref_flux > 0 AND throughput > 0 AND airmass IS NOT NULL
