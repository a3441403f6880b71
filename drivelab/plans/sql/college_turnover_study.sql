-- College touchdown rates after turnovers over 2014-2019, the seasons the study reads.
-- same: college_turnover_touchdown_rate
