SELECT udi, CAST(twf + 2 * hdf + 3 * pwf AS INTEGER) AS class, CAST(twf + 2 * hdf + 3 * pwf - 1 AS INTEGER) AS index,
       twf + hdf + pwf > 1 AS multiple
FROM machine_status
WHERE twf + 2 * hdf + 3 * pwf BETWEEN 1 AND 3
