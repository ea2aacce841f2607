-- Stand-in identifier, birth and enrollment dates per patient key.
SELECT DISTINCT patient_id,
       lpad(CAST((7 * patient_id + 100) % 900 + 100 AS VARCHAR), 3, '0') || '-' ||
       lpad(CAST((13 * patient_id + 10) % 90 + 10 AS VARCHAR), 2, '0') || '-' ||
       lpad(CAST((31 * patient_id + 1000) % 9000 + 1000 AS VARCHAR), 4, '0') AS stand_in_ssn,
       DATE '1930-01-01' + CAST((397 * patient_id) % 28000 AS INTEGER) AS stand_in_dob,
       DATE '2020-01-01' + CAST((53 * patient_id) % 1400 AS INTEGER) AS stand_in_enrollment
FROM patients
