-- The exported drive table reads back as the drive table.
-- same: drive_table
