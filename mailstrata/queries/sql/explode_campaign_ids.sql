SELECT file_path, response_index, position, campaign_id FROM listed_campaigns
