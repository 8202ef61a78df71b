from reviewtide.cli import main

main()
