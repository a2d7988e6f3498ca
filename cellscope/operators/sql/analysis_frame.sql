-- One row per stored count row whose sample, patient and project exist.
SELECT * FROM {measurement}
