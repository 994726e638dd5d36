"""Jobs that modify a workspace. Each job publishes all of its writes in a single commit."""
