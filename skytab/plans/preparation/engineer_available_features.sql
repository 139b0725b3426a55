WITH inputs AS (
    SELECT source_id, class,
           if(isfinite(COLUMNS(* EXCLUDE (source_id, class))), COLUMNS(* EXCLUDE (source_id, class)), NULL)
    FROM three_band_objects
), derived AS (
    SELECT *, g - r AS g_r, r - i AS r_i, g - i AS g_i,
           if(r = 0, 0, g / r) AS g_r_ratio, if(i = 0, 0, g / i) AS g_i_ratio, if(i = 0, 0, r / i) AS r_i_ratio,
           coalesce(list_sum([g, r, i]), 0) AS total_magnitude, list_avg([g, r, i]) AS mean_magnitude,
           list_stddev_samp([g, r, i]) AS magnitude_std,
           pow(10, -0.4 * g) AS g_flux, pow(10, -0.4 * r) AS r_flux, pow(10, -0.4 * i) AS i_flux,
           if(err_g = 0, 0, g / err_g) AS g_snr, if(r_err = 0, 0, r / r_err) AS r_snr
    FROM inputs
), finite AS (
    SELECT source_id, class,
           if(isfinite(COLUMNS(* EXCLUDE (source_id, class))), COLUMNS(* EXCLUDE (source_id, class)), NULL)
    FROM derived
), filled AS (
    SELECT source_id, class,
           coalesce(COLUMNS(* EXCLUDE (source_id, class)), median(COLUMNS(* EXCLUDE (source_id, class))) OVER ())
    FROM finite
)
SELECT source_id, g, r, i, "dec", err_g, r_err, pos_err, class,
       * EXCLUDE (source_id, g, r, i, "dec", err_g, r_err, pos_err, class)
FROM filled
