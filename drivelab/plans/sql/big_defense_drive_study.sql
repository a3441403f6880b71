-- The main study returns the drive-result shares per cohort.
-- same: drive_result_distribution
