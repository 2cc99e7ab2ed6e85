"""DataFrame -> DataFrame building blocks of the notification jobs and their reports."""
