"""Monthly event plans per regional office: their inputs, priorities, schedules and exports."""
