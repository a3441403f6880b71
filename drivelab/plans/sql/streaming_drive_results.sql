-- Drive-result shares once every streamed play has arrived.
-- same: drive_result_distribution
