-- uses: discharge_points
SELECT cell_id, cycle_number, count(*)::INT AS n_points,
       list(voltage_v ORDER BY sample_idx) AS voltages,
       list(capacity_ah ORDER BY sample_idx) AS capacities
FROM discharge_points
GROUP BY ALL
