FROM draft_deployments
