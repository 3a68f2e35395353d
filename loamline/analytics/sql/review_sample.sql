-- The twentieth of each stratum's unchecked visits with the smallest digests.
SELECT *, count(*) OVER (PARTITION BY protocol, year_sampled) AS n_candidates
FROM (SELECT DISTINCT protocol, year_sampled, event_name FROM soil_chemistry
      WHERE qc_status = 0 AND event_name <> 'TBD')
QUALIFY row_number() OVER (PARTITION BY protocol, year_sampled ORDER BY sha256(event_name))
    <= ceil(n_candidates / 20)
