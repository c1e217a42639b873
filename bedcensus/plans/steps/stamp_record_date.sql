SELECT cms_feed.*, record_date FROM cms_feed JOIN $clean_cms_feed USING (row_id)
